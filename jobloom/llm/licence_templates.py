"""Templates for licence detection: notices, key passages and full texts."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class Template(NamedTuple):
    """A reference text used to detect a licence.

    `name` is the phrase that distinguishes the licence from similar ones, such as a version or a
    restriction. A passage must contain all of it to match, regardless of similarity. If `whole` is
    set, the text is aligned on occurrences of its name and compared in full.
    """

    licence: str
    text: str
    name: str = ""
    whole: bool = False


# Names of unversioned licences as they appear in prose, keyed by SPDX identifier.
_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Zlib": "the zlib License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSD-4-Clause": "the BSD 4-Clause License",
}

# Versioned licence families, as (SPDX prefix, name, versions).
_FAMILIES = (
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)

# Creative Commons licence types, condition names and versions.
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_WORDS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# The opening words of the full texts in `licence_texts`.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": "The Artistic License Preamble",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the copyright
holder."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions:"""

_GNU_HEADERS = (
    """you can redistribute it and/or modify it under the terms of the {} as published by the Free
    Software Foundation, either version {}""",
    "under the terms of the {} as published by the Free Software Foundation, version {}",
)


def _iter_licence_names() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX identifier, name variant, required part of the name) tuples."""
    for licence, name in _NAMES.items():
        yield licence, name, name.removeprefix("the ")
    for prefix, name, versions in _FAMILIES:
        for version in versions:
            for versioned_name in (f"{name} {version}", f"{prefix} {version}"):
                yield f"{prefix}-{version}", f"the {versioned_name}", versioned_name
    for kind in _CC_KINDS:
        conditions = "-".join(map(_CC_WORDS.get, kind.split("-")))
        for version, jurisdiction in _CC_VERSIONS.items():
            licence = f"CC-{kind}-{version}"
            versioned_name = f"Commons {conditions} {version}"
            yield licence, licence, licence
            yield licence, f"a Creative {versioned_name} {jurisdiction}", versioned_name
    yield "CC0-1.0", "CC0 1.0", "CC0 1.0"


def _iter_notice_templates() -> Iterator[Template]:
    for licence, name, required_phrase in _iter_licence_names():
        yield Template(licence, f"Licensed under {name}", required_phrase)
        yield Template(licence, f"the terms of {name}", required_phrase)
        yield Template(
            licence, f"SPDX-License-Identifier: {licence}", f"Identifier: {licence}"
        )
    for prefix, name, versions in _FAMILIES:
        for version in versions if prefix.endswith("GPL") else ():
            for header in (
                header_format.format(name, version) for header_format in _GNU_HEADERS
            ):
                yield Template(
                    f"{prefix}-{version}", header, header[header.index("GNU") :]
                )


def _iter_full_text_templates() -> Iterator[Template]:
    for licence, title in _TITLES.items():
        path = Path(__file__).with_name("licence_texts") / f"{licence}.txt"
        yield Template(licence, path.read_text(encoding="utf-8"), title, whole=True)


TEMPLATES = (
    *dict.fromkeys(_iter_notice_templates()),
    *_iter_full_text_templates(),
    Template("MIT", _MIT_GRANT),
    Template("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    Template("ISC", _ISC_GRANT, "provided that the above copyright notice"),
    Template("Zlib", _ZLIB_GRANT),
    Template("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause",
        f"{_BSD_TERMS} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "to endorse",
    ),
    Template(
        "BSD-4-Clause",
        f"{_BSD_TERMS} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "advertising materials",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
)
