"""Text templates for common licenses, labeled with their SPDX identifiers."""

from importlib.resources import files

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each license in one-line notices.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
}

# One-line notice templates, formatted with a license name.
_NOTICES = [
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS
IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

# The standard file header for each license, or its grant clause if it has no header.
_LICENSE_EXCERPTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TERMS.format(third_clause=""),
    "BSD-3-Clause": _BSD_TERMS.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}

_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {kind} Public License for more details. You should have received a copy of the GNU
{kind} Public License along with this program"""

_GNU_KINDS = {
    "AGPL-3.0": "Affero General",
    "GPL-2.0": "General",
    "GPL-3.0": "General",
    "LGPL-2.1": "Lesser General",
    "LGPL-3.0": "Lesser General",
}

# Pair every GNU license with every ending so the ending cannot outweigh the version in a match.
_GNU_ENDINGS = [
    ". If not, see <https://www.gnu.org/licenses/>.",
    """; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor,
    Boston, MA 02110-1301 USA.""",
]

_HEADER_ENDINGS = {
    "Apache-2.0": """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the
        License.""",
    "MPL-2.0": "https://mozilla.org/MPL/2.0/.",
}

_FULL_HEADERS = [
    *(
        (spdx, f"{_LICENSE_EXCERPTS[spdx]} {ending}")
        for spdx, ending in _HEADER_ENDINGS.items()
    ),
    *(
        (
            spdx,
            f"{_LICENSE_EXCERPTS[spdx]} {_GNU_WARRANTY}{ending}".format(
                kind=kind
            ).replace("program", work_type),
        )
        for spdx, kind in _GNU_KINDS.items()
        for ending in _GNU_ENDINGS
        for work_type in ("program", "library")
    ),
]

_FULL_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in (files("holdall.llm") / "license_texts").iterdir()
    if file.name.endswith(".txt")
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_LICENSE_EXCERPTS.items(),
    *_FULL_HEADERS,
    *_FULL_TEXTS,
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        (spdx, notice.format(name))
        for spdx, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
)
