"""Taxi trips: time-window feature tables per ZIP code, and fare models that look them up."""
