"""Recommender queries over ``grocery_orders``, ``grocery_lines`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.plans.grocery import queries as grocery
from tallyhouse.sources.warehouse import Warehouse
