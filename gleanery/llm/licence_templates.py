"""Text templates used to detect common licences, labelled with their SPDX identifiers.

Square brackets mark required phrases that distinguish a licence from similar ones. A text must contain them to match.
"""

from __future__ import annotations

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used [to endorse or promote]
    products derived from this software without specific prior written permission."""
_BSD_ADVERTISING = """
    [All advertising materials] mentioning features or use of this software must display the following acknowledgement:
    This product includes software developed by the copyright holder."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software [without restriction], including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software [for any purpose] with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_TERMS = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
    IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""
_APACHE_GRANT = """
    Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
    distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and limitations under
    the License."""
_GNU_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of [the {name}] as
    published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any later
    version."""
_GNU_TERMS = """
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have
    received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_OLD_MOZILLA_NOTICE = """
    The contents of this file are subject to the [Mozilla Public License Version 1.1] (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
_GFDL_GRANT = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the [GNU Free
    Documentation License, Version {version}] or any later version published by the Free Software Foundation"""

# Name, version and release date of each GNU licence, as they appear in the title of its full text.
_GNU_LICENCES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}
# Opening lines of the full texts of non-GNU licences.
_LICENCE_TITLES = {
    "Apache-2.0": "[Apache License Version 2.0, January 2004]",
    "Artistic-1.0": "The [Artistic License Preamble The intent] of this document is to state the conditions",
    "Artistic-2.0": "The [Artistic License 2.0] Everyone is permitted to copy and distribute verbatim copies",
    "CC0-1.0": "Creative Commons Legal [Code CC0 1.0] Universal",
    "EPL-1.0": "[Eclipse Public License - v 1.0] THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS",
    "EPL-2.0": "[Eclipse Public License - v 2.0] THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS",
    "MPL-1.1": "[Mozilla Public License Version 1.1 1. Definitions]",
    "MPL-2.0": "[Mozilla Public License Version 2.0 1. Definitions]",
}
# Abbreviation and full name of each Creative Commons variant.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Versions of other licences that are detected by name, keyed by (SPDX prefix, full name).
_LICENCE_VERSIONS = {
    ("Apache", "Apache License"): ("1.1", "2.0"),
    ("Artistic", "Artistic License"): ("1.0", "2.0"),
    ("BUSL", "Business Source License"): ("1.1",),
    ("CDDL", "Common Development and Distribution License"): ("1.0", "1.1"),
    ("EPL", "Eclipse Public License"): ("1.0", "2.0"),
    ("EUPL", "European Union Public License"): ("1.1", "1.2"),
    ("MPL", "Mozilla Public License"): ("1.1", "2.0"),
    ("SSPL", "Server Side Public License"): ("1.0",),
}
# Licence names used in one-line statements, followed by the templates for those statements.
_LICENCE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"BSD-{clauses}-Clause", f"the BSD {clauses}-Clause License")
        for clauses in (2, 3, 4)
    ),
    *(
        (f"{spdx_prefix}-{version}", f"the {name}{version_prefix} {version}")
        for (spdx_prefix, name), versions in _LICENCE_VERSIONS.items()
        for version in versions
        for version_prefix in ("", ", Version")
    ),
    *(
        (spdx, f"the {alias}, version {version}")
        for spdx, (name, version, _) in _GNU_LICENCES.items()
        for alias in (name, f"GNU {spdx.partition('-')[0]}")
    ),
    *(
        (f"CC-{abbreviation}-{version}", f"{alias} {version}")
        for abbreviation, name in _CREATIVE_COMMONS_VARIANTS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
        for alias in (
            f"CC {abbreviation}",
            f"a Creative Commons {name}",
            f"the Creative Commons {name}",
        )
    ),
]
_STATEMENT_TEMPLATES = (
    "Licensed [under {}].",
    "Released [under {}].",
    "Distributed [under {}].",
    "[under the terms of {}].",
)
# Phrases that indicate a licence statement without identifying the licence.
_GENERIC_LICENCE_PHRASES = (
    "SPDX-License-Identifier",
    *(f"licensed under {word}" for word in ("the", "a", "CC")),
    *(
        f"{subject} is licensed under"
        for subject in ("work", "file", "code", "software", "project")
    ),
    *(
        f"{verb} under the terms of"
        for verb in ("released", "distributed", "modify it")
    ),
)

PROPRIETARY_LICENCE = "LicenseRef-Proprietary"
UNKNOWN_LICENCE = "LicenseRef-Unknown"

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_TERMS),
    ("ISC", _ISC_GRANT),
    ("ISC", _ISC_GRANT + _ISC_TERMS),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    (
        "BSD-4-Clause",
        _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_GRANT + _APACHE_TERMS),
    ("MPL-1.1", _OLD_MOZILLA_NOTICE),
    ("MPL-2.0", _MOZILLA_NOTICE),
    (
        "Unlicense",
        "This is [free and unencumbered] software released into the public domain.",
    ),
    (PROPRIETARY_LICENCE, "All rights reserved."),
    *(
        (spdx, template.format(name=name, version=version))
        for spdx, (name, version, _) in _GNU_LICENCES.items()
        for template in (
            [_GFDL_GRANT]
            if spdx.startswith("GFDL")
            else [_GNU_GRANT, _GNU_GRANT + _GNU_TERMS]
        )
    ),
    *(
        (spdx, f"[{name} Version {version}, {date}]")
        for spdx, (name, version, date) in _GNU_LICENCES.items()
    ),
    *_LICENCE_TITLES.items(),
    *((UNKNOWN_LICENCE, f"[{phrase}]") for phrase in _GENERIC_LICENCE_PHRASES),
    *(
        (spdx, statement.format(name))
        for spdx, name in _LICENCE_NAMES
        for statement in _STATEMENT_TEMPLATES
    ),
    *(
        (spdx, f"[SPDX-License-Identifier: {spdx}]")
        for spdx in [*dict(_LICENCE_NAMES), "Unlicense"]
    ),
)
