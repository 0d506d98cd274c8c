"""Known licence texts by their usual short names: whole licences and the notices that refer to them.

``KNOWN_TEXTS`` can be extended: ``{**KNOWN_TEXTS, "Own-1.0": (text, *notices("Own License"))}``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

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
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_SUBJECTS = ("", *(f"{s} is " for s in ("This work", "This program", "This software", "This project", "This library", "This file", "This document", "The code", "Content")))
_VERBS = ("licensed", "released", "distributed", "available")


def notices(*names: str) -> tuple[str, ...]:
    """The usual sentences that put something under a licence, for each name that the licence goes by."""
    ways = product(_SUBJECTS, _VERBS, ("under", "under the terms of"), ("", "the "), names)
    return tuple(f"{subject}{verb} {under} {the}{name}." for subject, verb, under, the, name in ways)


def _identifiers(*names: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {name}" for name in names)


def _whole(name: str) -> tuple[str, ...]:
    """A licence with and without the advice on its use that follows the terms."""
    text = files(__package__).joinpath("known_licenses", f"{name}.txt").read_text("utf-8")
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return (text, terms + end, terms) if end else (text,)


def _titled(text: str, *titles: str) -> tuple[str, ...]:
    return (text, *(f"{title}\n\n{text}" for title in titles))


def _gnu(long: str, short: str, version: str) -> tuple[str, ...]:
    """Notices of a GNU licence, for this version alone or later ones too."""
    numbers = {version, version.removesuffix(".0")}
    names = [f"{name}{mark}{n}" for n in sorted(numbers) for name in (f"GNU {long}", long, f"GNU {short}", short) for mark in (", version ", " v", " ")]
    names += [f"{short}v{n}" for n in sorted(numbers)]
    later = [f"{name}{end}" for name in names for end in (" or later", " or any later version", ", or (at your option) any later version")]
    subjects = (f"{kind} is free software; you can redistribute it and/or modify it" for kind in ("This program", "This library", "This file", "This software"))
    ends = ("", ", or (at your option) any later version", " only", ", or any later version")
    usual = tuple(
        f"{subject} under the terms of the GNU {long} as published by the Free Software Foundation{which}{end}."
        for subject, n, end in product(subjects, sorted(numbers), ends)
        for which in (f", either version {n} of the License", f", version {n} of the License", f", version {n}")
    )
    return notices(*names, *later) + usual + _identifiers(*(f"{short}-{version}{end}" for end in ("", "-only", "-or-later", "+")))


def _creative_commons() -> dict[str, tuple[str, ...]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = {}
    for parts, version in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("3.0", "4.0")):
        long = f"Creative Commons {'-'.join(words[p] for p in parts.split('-'))} {version}"
        kind = "International" if version == "4.0" else "Unported"
        names = (f"CC {parts} {version}", f"CC-{parts} {version} license", long, f"{long} License", f"{long} {kind}", f"{long} {kind} License")
        found[f"CC-{parts}-{version}"] = notices(*names) + _identifiers(f"CC-{parts}-{version}")
    return found


_BSD3 = _whole("BSD-3-Clause")[0]
_BSD2 = re.sub(r"(?s)\n3\. .*?(?=\n\n)", "", _BSD3)


def _bsd(text: str, clauses: str, *others: str) -> tuple[str, ...]:
    """The licence with its conditions numbered or listed by other marks, and its notices."""
    names = (f"BSD {clauses}-Clause License", f"{clauses}-Clause BSD License", *others)
    listed = re.sub(r"(?m)^[0-9]\. ", "* ", text)
    titles = (*names, f"The {names[0]}")
    return _titled(text, *titles) + _titled(listed, *titles) + notices(*names) + _identifiers(f"BSD-{clauses}-Clause")


KNOWN_TEXTS: dict[str, tuple[str, ...]] = {
    "MIT": _titled(_MIT, "MIT License", "The MIT License", "The MIT License (MIT)") + notices("MIT License", "MIT") + _identifiers("MIT"),
    "ISC": _titled(_ISC, "ISC License", "The ISC License") + notices("ISC License", "ISC") + _identifiers("ISC"),
    "BSD-2-Clause": _bsd(_BSD2, "2", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": _bsd(_BSD3, "3", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "Apache-2.0": _whole("Apache-2.0")
    + notices("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache 2 License")
    + _identifiers("Apache-2.0"),
    "GPL-2.0": _whole("GPL-2.0") + _gnu("General Public License", "GPL", "2.0"),
    "GPL-3.0": _whole("GPL-3.0") + _gnu("General Public License", "GPL", "3.0"),
    "LGPL-2.1": _whole("LGPL-2.1") + _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _whole("LGPL-3.0") + _gnu("Lesser General Public License", "LGPL", "3.0"),
    "MPL-1.1": _whole("MPL-1.1") + notices("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1") + _identifiers("MPL-1.1"),
    "MPL-2.0": _whole("MPL-2.0") + notices("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0") + _identifiers("MPL-2.0"),
    "CC0-1.0": _whole("CC0-1.0") + notices("CC0 1.0", "CC0 1.0 Universal") + _identifiers("CC0-1.0"),
    **_creative_commons(),
}
