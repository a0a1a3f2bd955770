"""Wordings by which public licenses are stated, by SPDX identifier.

Each wording of a family stands here for every member of it. A text that names one version or
variant is then always closest to the wording of its own license, never to that of a sibling.
An identifier without a version is that of a notice that names none. Long licenses are known by
the title and the opening of their texts.
"""

from __future__ import annotations

from itertools import product

_GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2", "2.1", "3")), "AGPL": ("Affero General", ("1", "3"))}
_GNU_TITLES = {
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
}
_CC_PARTS = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")}
_CC_KINDS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_CLOSING = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Names after "under the", and wordings of their own.
_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "Apache-1.1": ("Apache Software License, Version 1.1", "Apache License, Version 1.1"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 License", "Creative Commons Zero", "Creative Commons CC0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License, version 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "MPL-1.1": ("Mozilla Public License, v. 1.1", "Mozilla Public License, version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License", "zlib/libpng License"),
}
_WORDINGS = {
    "Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": (_BSD_OPENING + _BSD_CLOSING,),
    "BSD-3-Clause": (_BSD_OPENING + _BSD_NAMES + _BSD_CLOSING,),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "CC0 1.0 Universal",
    ),
    "EPL-1.0": ("Eclipse Public License - v 1.0",),
    "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "0BSD": (f"{_ISC}. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES",),
    "ISC": (_ISC, f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "MIT License Copyright",
    ),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",),
}


def _stated(name: str) -> list[str]:
    """The customary sentences around a license's name."""
    return [f"{start} {name}" for start in ("under the", "licensed under the", "released under the", "distributed under the", "under the terms of the", "licensed under", "released under")]


def _gnu() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for short, (kind, versions) in _GNU.items():
        kinds = (kind, "Library General") if short == "LGPL" else (kind,)
        for k in kinds:
            granted = f"you can redistribute it and/or modify it under the terms of the GNU {k} Public License"
            found.setdefault(short, []).extend([*_stated(f"GNU {k} Public License"), f"{granted} as published by the Free Software Foundation"])
            for v in versions:
                own = found.setdefault(f"{short}-{v if '.' in v else v + '.0'}", [])
                for name in (f"GNU {k} Public License, version {v}", f"GNU {k} Public License v{v}"):
                    own += _stated(name)
                own += [
                    f"{granted} as published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version",
                    f"{granted} as published by the Free Software Foundation, version {v} of the License",
                    f"{granted} version {v} as published by the Free Software Foundation",
                ]
        found[short] += _stated(f"GNU {short}")
        for v in versions:
            own = found[f"{short}-{v if '.' in v else v + '.0'}"]
            for name in (f"GNU {short} version {v}", f"GNU {short} v{v}", f"GNU {short}v{v}", f"{short} version {v}", f"{short} v{v}", f"{short}v{v}", f"{short}-{v}"):
                own += _stated(name)
    for license, title in _GNU_TITLES.items():
        found[license].append(title)
    return found


def _creative_commons() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for kind in _CC_KINDS:
        short = "-".join(("BY", *kind))
        for parts in product(*(_CC_PARTS[k] for k in kind)):
            name = "-".join(("Creative Commons Attribution", *parts))
            found.setdefault(f"CC-{short}", []).extend(f"under {a} {name} License" for a in ("a", "the"))
            for v in _CC_VERSIONS:
                found.setdefault(f"CC-{short}-{v}", []).extend(f"under {a} {name} {v}" for a in ("a", "the", "the terms of the"))
        for v in _CC_VERSIONS:
            found[f"CC-{short}-{v}"] += [f"under CC {short} {v}", f"licensed under CC {short} {v}", f"under a CC {short} {v}", f"under the CC {short} {v}"]
        title = "-".join(("Creative Commons Attribution", *(_CC_PARTS[k][0] for k in kind)))
        found[f"CC-{short}-4.0"].append(f"You accept and agree to be bound by the terms and conditions of this {title} 4.0 International Public License")
    return found


def _all_notices() -> dict[str, tuple[str, ...]]:
    found = {**_gnu(), **_creative_commons()}
    for license, names in _NAMES.items():
        found.setdefault(license, []).extend(s for name in names for s in _stated(name))
    for license, wordings in _WORDINGS.items():
        found.setdefault(license, []).extend(wordings)
    for license, wordings in found.items():
        wordings.append(f"SPDX-License-Identifier: {license}")
    return {license: tuple(dict.fromkeys(wordings)) for license, wordings in found.items()}


#: License and its wordings.
NOTICES = _all_notices()
