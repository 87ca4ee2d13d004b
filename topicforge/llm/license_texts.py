"""What licenses ask to have written: short notices, file headers, and their own texts.

Names are SPDX identifiers, without "only" or "or later". The AGPL's own text is known by its title.
"""

from __future__ import annotations

from importlib.resources import files

_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
_GRANT_ONE = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} version {1} as published by the Free Software Foundation."
_WORK = "This work is licensed under the GNU {0}, version {1}."
_GNU = {
    "GPL-3.0": ("General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_HEADERS = {
    "All rights reserved": ["All rights reserved."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
}


def known_notices() -> dict[str, list[str]]:
    """All notices, headers and texts by license."""
    found = {name: list(texts) for name, texts in _HEADERS.items()}
    for name, about in _GNU.items():
        found.setdefault(name, []).extend(form.format(*about) for form in (_WORK, _GRANT, _GRANT_ONE))
    for short, long in _CREATIVE_COMMONS.items():
        found[f"CC-{short}-4.0"] = [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {long} 4.0 International License."]
    for text in sorted(files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        found.setdefault(text.name.removesuffix(".txt"), []).append(text.read_text(encoding="utf-8"))
    return found
