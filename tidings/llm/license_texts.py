"""Texts of common licences and the notices that stand for them."""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

GNU = """
This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version.
"""

GNU_ONLY = """
This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version
{version} as published by the Free Software Foundation.
"""

CC0 = """
To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.
"""

CC0_SOFTWARE = """
To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

#: (licence, name in its notices, what it covers, version)
GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "program", "2"),
    ("GPL-3.0", "General Public License", "program", "3"),
    ("LGPL-2.0", "Library General Public License", "library", "2"),
    ("LGPL-2.1", "Lesser General Public License", "library", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "library", "3"),
    ("AGPL-3.0", "Affero General Public License", "program", "3"),
]

#: Short names of the Creative Commons licences, and the long ones that their notices use.
CC_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CC_VERSIONS = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")]

#: (licence, text); a licence may have several texts, and each needs five words or more.
TEMPLATES = [
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("BSD", BSD),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", MPL),
    ("CC0-1.0", CC0),
    ("CC0-1.0", CC0_SOFTWARE),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    ("Unlicense", UNLICENSE),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _license, _name, _work, _version in GNU_LICENSES:
    TEMPLATES += [
        (_license, GNU.format(work=_work, name=_name, version=_version)),
        (_license, GNU_ONLY.format(work=_work, name=_name, version=_version)),
        (_license, f"This work is licensed under the GNU {_name}, version {_version}."),
    ]
for _short, _long in CC_LICENSES:
    for _version, _scope in CC_VERSIONS:
        TEMPLATES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_long} {_version} {_scope} License."),
        ]

#: Words that tell licences of one family apart, with the term that each stands for.
TERMS = {
    "affero": "affero",
    "lesser": "lesser",
    "noncommercial": "nc",
    "commercial": "nc",
    "nc": "nc",
    "sharealike": "sa",
    "alike": "sa",
    "sa": "sa",
    "noderivatives": "nd",
    "noderivs": "nd",
    "derivatives": "nd",
    "derivative": "nd",
    "derivs": "nd",
    "nd": "nd",
}
#: The same for words that do so only after a certain other word.
TERMS_AFTER = {("gnu", "library"): "lesser"}
#: Words after which a number is a version.
BEFORE_VERSION = {"version", "v", "license", "licence", "attribution", "by", "cc0", "zero", "mpl", *TERMS}
