"""What license notices say: usual wordings for each license, and passages of the full texts.

Licenses have their SPDX names. ``GPL``, ``LGPL``, ``AGPL`` and ``BSD`` stand for
notices that hold for any version, and are met beside the version where one is named.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

#: One common notice for each of some licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: What comes before a name too short to be a notice alone.
LEADS = (
    "licensed under", "released under", "distributed under", "available under", "published under", "provided under",
    "shared under", "offered under", "under the", "under a", "under an", "terms of the", "subject to the",
    "covered by the", "governed by the", "license is", "license is the", "license identifier",
)

_SHORT = {
    "MIT": ["MIT license", "MIT licence", "MIT/X11 license", "MIT-style license", "Expat license"],
    "Apache-2.0": ["Apache 2.0", "Apache-2.0", "Apache 2 license", "Apache v2", "Apache License 2.0", "Apache License v2", "ASL 2.0"],
    "BSD": ["BSD license", "BSD licence", "BSD-style license"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2 clause", "2-clause BSD", "two-clause BSD", "simplified BSD", "FreeBSD license"],
    "BSD-3-Clause": ["BSD-3-Clause", "3-clause BSD", "three-clause BSD", "new BSD", "modified BSD", "revised BSD"],
    "ISC": ["ISC license", "ISC licence"],
    "MPL-2.0": ["MPL 2.0", "MPL v2", "MPLv2", "MPL version 2"],
    "MPL-1.1": ["MPL 1.1"],
    "EPL-2.0": ["EPL 2.0", "EPL v2"],
    "EPL-1.0": ["EPL 1.0"],
    "CC0-1.0": ["CC0", "CC0 license", "Creative Commons Zero"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["BSL 1.0", "Boost license"],
    "Zlib": ["zlib license", "zlib/libpng license"],
    "GPL": ["GPL", "GNU GPL", "GNU General Public License", "GNU General Public Licence"],
    "LGPL": ["LGPL", "GNU LGPL", "GNU Lesser General Public License", "GNU Lesser General Public Licence"],
    "AGPL": ["AGPL", "GNU AGPL", "GNU Affero General Public License", "GNU Affero General Public Licence"],
}

_WHOLE = {
    "MIT": ["MIT License Copyright", "The MIT License (MIT)", "licensed under MIT", "licensed under the MIT", "released under MIT", "License-Identifier: MIT", "opensource.org/licenses/MIT"],
    "ISC": ["ISC License Copyright", "licensed under ISC", "licensed under the ISC", "released under ISC", "License-Identifier: ISC", "opensource.org/licenses/ISC", "copy, modify, and/or distribute this software for any purpose with or without fee"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License, v2.0", "apache.org/licenses/LICENSE-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "nor the names of its contributors may be used to endorse or promote products derived from"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "mozilla.org/MPL/2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License Version 1.1", "Mozilla Public License v1.1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication", "publicdomain/zero/1.0"],
    "BSL-1.0": ["Boost Software License"],
    "AGPL-3.0": ["if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network"],
}

_GNU = [
    ("GPL-2.0", "GPL", "General", "2"),
    ("GPL-3.0", "GPL", "General", "3"),
    ("LGPL-2.0", "LGPL", "Library General", "2"),
    ("LGPL-2.1", "LGPL", "Lesser General", "2.1"),
    ("LGPL-3.0", "LGPL", "Lesser General", "3"),
    ("AGPL-3.0", "AGPL", "Affero General", "3"),
]
_TERMS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"],
}

#: Words that are common in notices and rare elsewhere.
TELLING = frozenset(
    """license licence licensed licenses licensor licensable sublicense copyright copyrighted warranty warranties
    redistribute redistribution redistributions merchantability noninfringement commons apache mozilla eclipse affero
    gpl lgpl agpl gplv2 gplv3 lgplv2 lgplv3 agplv3 gnu mpl mplv2 epl asl bsl bsd freebsd cc cc0 unlicense
    creativecommons publicdomain""".split()
)

TEXTS = Path(__file__).parent / "license_texts"
PASSAGE_WORDS = 32
#: Words below which all of a text's own passages count.
SHORT_TEXT = 300
#: Full texts that aren't here but share passages with one that is: only what names the license tells them apart.
_SHARED = {"GPL-3.0": ("terms and conditions 0 definitions", "13 use with the gnu affero")}


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _gnu(short: str, kind: str, version: str) -> tuple[list[str], list[str]]:
    """Names that need a lead, and whole notices."""
    brief = [f"{short} {version}", f"{short}v{version}", f"{short} v{version}", f"{short} version {version}"]
    whole = [f"GNU {b}" for b in brief if " " in b]
    for name in (f"GNU {kind} Public License", f"GNU {kind} Public Licence"):
        whole += [f"{name} {version}", f"{name} v{version}", f"{name} version {version}", f"version {version} of the {name}"]
        whole += [f"{name} ({short}) version {version}", f"{name} as published by the Free Software Foundation, version {version}"]
        whole += [f"{name} as published by the Free Software Foundation; either version {version}"]
    return brief, [*whole, f"licenses/{short}-{version}"]


def passages(texts: dict[str, str], size: int = PASSAGE_WORDS) -> list[tuple[str, str]]:
    """Passages of each text that aren't largely in another text too; of long texts, those rich in telling words."""
    read = {name: words(text) for name, text in texts.items()}
    triples = {name: {*zip(w, w[1:], w[2:])} for name, w in read.items()}
    found = []
    for name, w in read.items():
        others = set().union(*(t for n, t in triples.items() if n != name))
        at = 0
        while at + size <= len(w):
            part = w[at : at + size]
            cut = [*zip(part, part[1:], part[2:])]
            telling = len(w) < SHORT_TEXT or sum(not TELLING.isdisjoint(t) for t in cut) > size // 4
            if telling and sum(t in others for t in cut) <= size // 2:
                found.append((name, " ".join(part)))
                at += size
            else:
                at += size // 4
    return found


@lru_cache(1)
def wordings() -> tuple[tuple[str, str], ...]:
    """Pairs of license and text; any of a license's texts is a notice of it."""
    short, whole = [(n, t) for n, ts in _SHORT.items() for t in ts], [(n, t) for n, ts in _WHOLE.items() for t in ts]
    for license, name, kind, version in _GNU:
        brief, full = _gnu(name, kind, version)
        short += [(license, t) for t in brief]
        whole += [(license, t) for t in full]
    for terms, names in _TERMS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            texts = [f"CC {terms} {version}", f"licenses/{terms}/{version}", *(f"Creative Commons {n} {version}" for n in names)]
            whole += [(f"CC-{terms}-{version}", t) for t in texts]
    whole += [(n, f"{lead} {t}") for n, t in short for lead in LEADS]
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted(TEXTS.glob("*.txt"))}
    for name, (start, end) in _SHARED.items():
        text = " ".join(words(texts[name]))
        texts[name] = text[: text.index(start)] + text[text.index(end) :]
    found = {(n, " ".join(words(t))) for n, t in [*NOTICES.items(), *whole, *passages(texts)]}
    return tuple(sorted(pair for pair in found if pair[1].count(" ") >= 2))
