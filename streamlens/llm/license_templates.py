"""Text templates for common licenses and license notices."""

from __future__ import annotations

from typing import NamedTuple

PUBLIC_DOMAIN = "public-domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"


class Template(NamedTuple):
    """A text variant of the license with the SPDX identifier ``license``."""

    license: str
    category: str
    text: str


# Full texts of short licenses and standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
You should have received a copy of the {name} along with this program.
"""

# Format strings for one-sentence license notices.
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)
# Full names of the Creative Commons license conditions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_templates(
    spdx_id: str, category: str, names: list[str], *texts: str
) -> list[Template]:
    notices = (notice.format(name) for name in names for notice in _NOTICES)
    return [Template(spdx_id, category, text) for text in (*texts, *notices)]


def _build_gnu_templates(short_name: str, name: str, version: str) -> list[Template]:
    spdx_prefix = f"{short_name}-{float(version)}"
    header = _GNU_HEADER.format(name=name, version=version)
    notices = _build_templates(
        f"{spdx_prefix}-only", COPYLEFT, [f"the {name}, version {version}"]
    )
    return [Template(f"{spdx_prefix}-or-later", COPYLEFT, header), *notices]


def _build_creative_commons_templates(code: str, category: str) -> list[Template]:
    full_name = "-".join(_CC_TERMS[condition] for condition in code.split("-"))
    names = [
        f"CC {code} 4.0",
        f"a Creative Commons {full_name} 4.0 International License",
    ]
    return _build_templates(f"CC-{code}-4.0", category, names)


TEMPLATES = (
    *_build_templates("MIT", PERMISSIVE, ["the MIT License"], _MIT),
    *_build_templates("ISC", PERMISSIVE, ["the ISC License"], _ISC),
    *_build_templates(
        "BSD-2-Clause",
        PERMISSIVE,
        ["the BSD 2-Clause License"],
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    *_build_templates(
        "BSD-3-Clause",
        PERMISSIVE,
        ["the BSD 3-Clause License"],
        _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    *_build_templates(
        "Apache-2.0", PERMISSIVE, ["the Apache License, Version 2.0"], _APACHE_HEADER
    ),
    *_build_templates(
        "MPL-2.0", COPYLEFT, ["the Mozilla Public License 2.0"], _MOZILLA_HEADER
    ),
    *_build_gnu_templates("GPL", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", PERMISSIVE),
    *_build_creative_commons_templates("BY-SA", COPYLEFT),
    *_build_creative_commons_templates("BY-ND", RESTRICTED),
    *_build_creative_commons_templates("BY-NC", RESTRICTED),
    *_build_creative_commons_templates("BY-NC-SA", RESTRICTED),
    *_build_creative_commons_templates("BY-NC-ND", RESTRICTED),
    *_build_templates("CC0-1.0", PUBLIC_DOMAIN, ["CC0 1.0 Universal"]),
    Template(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved."),
)
