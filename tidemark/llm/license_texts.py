"""Public licence notices to scan for: licence identifier and the wording that grants it."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer."""
BSD_BINARY = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

UNLICENSE_START = "This is free and unencumbered software released into the public domain."
UNLICENSE = f"""{UNLICENSE_START} Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large
and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
perpetuity of all present and future rights to this software under copyright law."""

GNU = {  # kind, version, date in the heading of the licence's own text
    "GPL-1.0": ("General", "1", "February 1989"), "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"), "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
BY_NAME = {
    "MIT": ["the MIT License"], "ISC": ["the ISC License"], "Unlicense": ["the Unlicense license"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"], "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "the CC0 1.0 license"]}


def _gnu(kind: str, version: str, date: str) -> list[str]:
    name = f"GNU {kind} Public License"
    free = "is free software: you can redistribute it and/or modify it under the terms of the"
    return [f"This work is licensed under the {name}, version {version}.", f"Licensed under the {name} v{version}.",
            f"This program {free} {name} as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version.",
            f"This program {free} {name} version {version} as published by the Free Software Foundation.",
            f"{name} Version {version}, {date}"]


def _creative_commons(kind: str, version: str) -> list[str]:
    name, scope = CREATIVE_COMMONS[kind], CREATIVE_COMMONS_VERSIONS[version]
    spellings = {name, name.replace("NoDerivatives", "NoDerivs"), name.replace("NonC", "Non-C").replace("eA", "e-A").replace("NoD", "No-D")}
    return [f"Licensed under CC {kind} {version}.", f"Released under CC {kind} {version}.",
            *(text for s in sorted(spellings) for text in (
                f"This work is licensed under a Creative Commons {s} {version} {scope} License.",
                f"Licensed under the Creative Commons {s} {version} License."))]


NOTICES = [
    *((name, f"{verb} under {title}.") for name, titles in BY_NAME.items() for title in titles
      for verb in ("Licensed", "Released")),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_DISCLAIMER}"),
    ("Apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied."""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD", BSD_START),  # what all variants share: an excerpt doesn't tell which one it is
    ("BSD-2-Clause", f"{BSD_START} {BSD_BINARY} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_START} {BSD_BINARY} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("BSD-4-Clause", f"{BSD_START} {BSD_BINARY} {BSD_ADVERTISING} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("ISC", f"{ISC_GRANT}, {ISC_CONDITION}"),
    ("ISC", f"{ISC_GRANT}, {ISC_CONDITION} {ISC_DISCLAIMER}"),
    ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("Unlicense", UNLICENSE_START),
    ("Unlicense", f"{UNLICENSE} {MIT_DISCLAIMER}"),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring
rights to this work."""),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *((name, text) for name, parts in GNU.items() for text in _gnu(*parts)),
    *((f"CC-{kind}-{version}", text) for kind in CREATIVE_COMMONS for version in CREATIVE_COMMONS_VERSIONS
      for text in _creative_commons(kind, version)),
]

# Words that tell licences apart: a notice fits only where the text has the same ones.
TELLING_WORDS = """mit apache bsd isc mpl mozilla unlicense gnu library lesser affero cc cc0 nc sa nd attribution
noncommercial commercial sharealike alike noderivatives noderivs derivatives derivs""".split()
