"""Wordings by which documents name, or carry, a licence.

Markup: ``[...]`` may be missing, ``{...|...}`` is any one of its wordings, and
``*9`` stands for up to nine words of any kind. Case and punctuation don't count.
"""

from __future__ import annotations

from itertools import product

#: Names that say which family of licences a text speaks of.
PHRASES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

_UNDER = "{licensed|released|distributed|available} under [the terms of]"
_VERSION = "[as published by the Free Software Foundation] [either] version"

#: Notices that put a work under one licence.
NOTICES = {
    "mit": f"{_UNDER} the MIT License",
    "apache-2.0": f"{_UNDER} the Apache License [Version] 2.0",
    "mpl-2.0": "subject to the terms of the Mozilla Public License {{version|v.} 2.0|2.0}",
    "gpl-2.0": f"{_UNDER} the GNU General Public License {_VERSION} 2",
    "gpl-3.0": f"{_UNDER} the GNU General Public License {_VERSION} 3",
    "lgpl-2.1": f"{_UNDER} the GNU Lesser General Public License {_VERSION} 2.1",
    "lgpl-3.0": f"{_UNDER} the GNU Lesser General Public License {_VERSION} 3",
    "agpl-3.0": f"{_UNDER} the GNU Affero General Public License {_VERSION} 3",
}
for (_short, _long), _version in product(
    {
        "by": "Attribution",
        "by-sa": "Attribution-{ShareAlike|Share Alike}",
        "by-nd": "Attribution-{NoDerivatives|NoDerivs}",
        "by-nc": "Attribution-NonCommercial",
        "by-nc-sa": "Attribution-NonCommercial-{ShareAlike|Share Alike}",
        "by-nc-nd": "Attribution-NonCommercial-{NoDerivatives|NoDerivs}",
    }.items(),
    ("3.0", "4.0"),
):
    NOTICES[f"cc-{_short}-{_version}"] = f"{_UNDER} [{{a|the}}] {{CC {_short}|Creative Commons {_long}}} {_version}"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: [{1|a}] Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. [{2|b}] Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY *16 "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

#: Whole licence texts.
TEXTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{NONINFRINGEMENT|NON-INFRINGEMENT}. IN NO EVENT SHALL *16 BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE.""",
    "bsd-2-clause": f"{_BSD} {_BSD_END}",
    "bsd-3-clause": f"""{_BSD} [{{3|c}}] Neither the name of *16 nor the names of *4 contributors may be used to endorse
or promote products derived from this software without specific prior written permission. {_BSD_END}""",
    "isc": """Permission to use, copy, modify, {and|and/or} distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND *16 DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
}
