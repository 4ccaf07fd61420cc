"""Built-in licence templates. Pass custom templates, such as the full SPDX texts, to recognise more licences."""

from __future__ import annotations

# GNU licence variants and Creative Commons licence elements, keyed by SPDX abbreviation.
_GNU_VARIANTS = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Licence names as they appear in titles and one-line notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "Elastic-2.0": ["Elastic License 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "SSPL-1.0": ["Server Side Public License, Version 1"],
    **{
        spdx_id: [f"GNU {kind} Public License, version {version}"]
        for spdx_id, (kind, version) in _GNU_VARIANTS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    **{
        f"CC-{elements}-{version}": [
            f"CC {elements} {version}",
            f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, elements.split('-')))} {version} {jurisdiction}",
        ]
        for elements in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    },
}
_NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
)

# Keywords that identify a licence family. To match a template, a notice must contain all of its family keywords.
FAMILY_WORDS = (
    "mit isc zlib bsd apache artistic boost business development elastic eclipse european gnu general mozilla server "
    "cc0 cc attribution"
).split()

# Patterns over lowercase tokens for short phrases that distinguish similar licences: versions, variants, extra
# conditions and negations. A notice only matches a template with exactly the same versions and qualifiers.
VERSION_PREFIX_PATTERN = r"v|(?:version|v|licen[sc]e|apache|cc0|by|nc|nd|sa|attribution|\w*(?:alike|commercial|deriv\w*)) "
QUALIFIERS = (
    r"lesser",
    r"library general",
    r"affero",
    *(f"{clause_count} clause" for clause_count in range(5)),
    r"by nc|non ?commercial",
    r"(?:by|nc) nd|no ?deriv\w+",
    r"(?:by|nc) sa|share ?alike",
    r"endorse",
    r"advertising",
    r"evil",
    r"commons clause",
    r"(?:not|never|no longer) (?:\w+ )?(?:licen[sc]ed|released|available|covered)",
)

# Published text of the short licences and standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {endorsement} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public
License for more details. You should have received a copy of the GNU {kind} Public License along with this program."""

RIGHTS_RESERVED = "All-Rights-Reserved"

TEMPLATES = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD.format(endorsement="")),
    ("BSD-3-Clause", _BSD.format(endorsement=_NO_ENDORSEMENT)),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    *(
        (spdx_id, _GNU.format(kind=kind, version=version))
        for spdx_id, (kind, version) in _GNU_VARIANTS.items()
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
    (RIGHTS_RESERVED, "Copyright (c) All rights reserved."),
    *(
        (
            spdx_id,
            (
                f"{prefix} the {name}"
                if prefix and "Licen" in name
                else f"{prefix} {name}"
            ),
        )
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
