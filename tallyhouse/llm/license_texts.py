"""Templates for well-known public licenses and their standard notices, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license text. A match must include every word in ``required``."""

    license: str
    text: str
    required: str = ""


_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

MIT = f"""{_MIT_GRANT}
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_AS_IS}"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE}
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# SPDX identifier, qualifier before "General Public License", and version.
GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")


def _base_templates() -> Iterator[Template]:
    yield Template("MIT", MIT)
    yield Template("MIT", _MIT_GRANT)
    yield Template("MIT", "Released under the MIT License", "under MIT License")
    yield Template("ISC", ISC, "provided")
    yield Template("BSD-2-Clause", BSD_2_CLAUSE)
    yield Template("BSD-3-Clause", BSD_3_CLAUSE, "endorse")
    for clauses in "23":
        yield Template(
            f"BSD-{clauses}-Clause",
            f"under the BSD {clauses}-Clause License",
            f"BSD {clauses}",
        )
    yield Template("Apache-2.0", APACHE_NOTICE, "Apache")
    yield Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    )
    yield Template("Apache-2.0", "Apache License, Version 2.0", "Apache License 2")
    yield Template("MPL-2.0", MOZILLA_NOTICE, "Mozilla 2")
    yield Template("MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla 2")
    yield Template("Unlicense", UNLICENSE, "unencumbered")
    for spdx_id, variant, version in GNU_LICENSES:
        title = f"GNU {variant} General Public License"
        required = f"GNU {variant} {version}"
        yield Template(
            spdx_id, GNU_NOTICE.format(title=title, version=version), required
        )
        yield Template(
            spdx_id,
            f"This work is licensed under the {title}, version {version}",
            required,
        )
        yield Template(spdx_id, f"{title}, version {version}", required)
    for terms in CC_LICENSES:
        long_name = "-".join(CC_TERMS[term] for term in terms.split("-"))
        for version in CC_VERSIONS:
            spdx_id = f"CC-{terms}-{version}"
            short_name = f"CC {terms} {version}"
            yield Template(spdx_id, f"Licensed under {short_name}", short_name)
            yield Template(spdx_id, short_name, short_name)
            yield Template(
                spdx_id,
                f"Creative Commons {long_name} {version}",
                f"Commons {long_name} {version}",
            )
    yield Template("CC0-1.0", "CC0 1.0 Universal")
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved")


def _with_spdx_tags(templates: list[Template]) -> tuple[Template, ...]:
    spdx_ids = dict.fromkeys(template.license for template in templates)
    tags = [
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}")
        for spdx_id in spdx_ids
    ]
    return (*templates, *tags)


TEMPLATES = _with_spdx_tags(list(_base_templates()))
