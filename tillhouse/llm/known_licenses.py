"""Default reference data for license scans: the full text of short licenses, and common notices for every license."""

import itertools
from collections.abc import Iterator

# SPDX identifier -> (category, names used in notices). Normalization strips "Version" and ".0", so they need no variants.
LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause"]),
    "MIT": ("permissive", ["MIT"]),
    "ISC": ("permissive", ["ISC"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause", "3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2"]),
    "CC0-1.0": ("permissive", ["CC0", "CC0 1.0 Universal"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4 International"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4 International"],
    ),
    "MPL-2.0": ("copyleft", ["Mozilla Public License 2"]),
    "LGPL-2.1": ("copyleft", ["GNU Lesser General Public License 2.1"]),
    "LGPL-3.0": ("copyleft", ["GNU Lesser General Public License 3"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License 2", "GNU GPL 2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License 3", "GNU GPL 3"]),
    "AGPL-3.0": ("copyleft", ["GNU Affero General Public License 3"]),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4 International"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4 International"],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4 International"],
    ),
}

# Fragments combined with a license name to generate one-line notices.
_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Content is",
]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "the", "a", "the terms of the"]
_ENDINGS = ["", "license"]

# Text of the short licenses (without copyright lines) and of the standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
}


def iter_known_wordings() -> Iterator[tuple[str, str, str]]:
    """Yield (license identifier, category, wording) for every built-in license wording."""
    yield "all-rights-reserved", "restricted", "All rights reserved."
    for spdx_id, (category, names) in LICENSES.items():
        wordings = [
            f"SPDX-License-Identifier: {spdx_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        wordings += map(
            " ".join,
            itertools.product(
                _SUBJECTS, _VERBS, _ARTICLES, [spdx_id, *names], _ENDINGS
            ),
        )
        if spdx_id in LICENSE_TEXTS:
            titles = [
                "",
                f"{names[0]} License",
                f"The {names[0]} License",
                f"The {names[0]} License ({spdx_id})",
            ]
            wordings += [f"{title}\n{LICENSE_TEXTS[spdx_id]}" for title in titles]
        yield from ((spdx_id, category, wording) for wording in wordings)
