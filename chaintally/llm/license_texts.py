"""Default reference texts and standard notices for license detection."""

from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)

# Maps each SPDX id to its category, followed by any aliases used in notices.
LICENSES = {
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "New BSD License"),
    "ISC": ("permissive",),
    "MIT": ("permissive",),
    "Zlib": ("permissive",),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("non-commercial",),
    "CC-BY-NC-SA-4.0": ("non-commercial",),
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "MPL-2.0": ("copyleft", "Mozilla Public License, version 2.0"),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# One-sentence notices have the form: subject + verb + article + license name.
_SUBJECTS = ("", "This work is", "This software is", "This project is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")

# Template for the first paragraph of the recommended GNU file header, and its per-license values.
_GNU_HEADER = """
    This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License,
    or (at your option) any later version.
"""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", 3),
    "GPL-2.0": ("General", 2),
    "GPL-3.0": ("General", 3),
    "LGPL-3.0": ("Lesser General", 3),
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted
"""
_ISC_CONDITION = """
    provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE.
"""
# Published text of the short licenses, and the standard file headers for Apache-2.0 and MPL-2.0.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:

    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    """,
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.
    """,
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
    """,
}


def _generate_file_headers(spdx_id: str) -> Iterator[str]:
    """Yield the SPDX tags and standard source file headers for a license."""
    tag = f"SPDX-License-Identifier: {spdx_id}"
    yield tag
    if spdx_id in _GNU_LICENSES:
        yield from (f"{tag}-only", f"{tag}-or-later")
        for software_type in ("program", "library"):
            yield _GNU_HEADER.format(software_type, *_GNU_LICENSES[spdx_id])
    if spdx_id == "Apache-2.0":
        yield TEXTS[spdx_id].split("\n\n")[0]


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(spdx_id, category, text)`` for notices, file headers and titled license texts."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for spdx_id, (category, *aliases) in LICENSES.items():
        names = [spdx_id, f"{spdx_id} License", *aliases]
        for notice_parts in product(_SUBJECTS, _VERBS, _ARTICLES, names):
            yield spdx_id, category, " ".join(notice_parts)
        yield from (
            (spdx_id, category, header) for header in _generate_file_headers(spdx_id)
        )
        if spdx_id in TEXTS:
            titles = [
                "",
                *names,
                f"The {spdx_id} License",
                f"The {spdx_id} License ({spdx_id})",
            ]
            yield from ((spdx_id, category, title + TEXTS[spdx_id]) for title in titles)
