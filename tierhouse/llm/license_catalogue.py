"""Built-in catalogue of license texts, file headers and one-line notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from itertools import product
from pathlib import Path

# Words and stems that the SPDX matching guidelines treat as equivalent, mapped to their canonical spelling.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Precomputed `compute_license_digests` output for published texts that are too long to bundle in `license_texts`.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "0872d5f29249d3e6a555149f4cc2f804",
    "CC0-1.0": "06e7a72726f77ea1bb6cde2266878eb8",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4",
    "GPL-2.0": "d7d70a5bb547336d490619ac3c6e599c",
    "GPL-3.0": "875df70df17167d49eb375b5d7eeec9a",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb7",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe8511",
    "MPL-1.1": "9577aad96a36b5fd4eade13ee82836b8",
    "MPL-2.0": "5766bd7420add5715dfdc82f0be976cf",
}

# Optional titles that may precede the license text.
_LICENSE_TITLES = {
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Zlib": ["zlib License"],
}
# Fragments used to generate notices such as "This work is licensed under the terms of the MIT License".
_NOTICE_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("code", "file", "project", "software", "work")),
]
_NOTICE_VERBS = ["available", "distributed", "licensed", "published", "released"]
_NOTICE_CONNECTORS = ["under", "under a", "under the", "under the terms of the"]
_LICENSE_ALIASES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "ISC": ["ISC", "ISC License"],
    "MIT": ["MIT", "MIT License"],
    "Unlicense": ["Unlicense"],
}
_VERSIONED_LICENSES = [
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MPL", "Mozilla Public License", ["2.0"]),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]


def license_texts() -> Iterator[tuple[str, str]]:
    """Yield (license identifier, text) pairs for every variant of the built-in license texts and notices."""
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        unnumbered = re.sub(r"(?m)^\d\. ", "", text)
        for title, body in product(
            ["", *_LICENSE_TITLES.get(path.stem, [])], {text, unnumbered}
        ):
            yield path.stem, f"{title}\n{body}"
    for identifier, names in _iter_license_names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        yield from ((identifier, f"License: {name}") for name in names)
        yield from (
            (identifier, " ".join(parts))
            for parts in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS, names
            )
        )
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _LICENSE_ALIASES.items()
    for family, name, versions in _VERSIONED_LICENSES:
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            prefixes = [family, f"{family} v", name, f"{name} v", f"{name}, version"]
            yield f"{family}-{version}", [
                " ".join(parts) for parts in product(prefixes, version_variants)
            ]
    for variant, (version, jurisdiction) in product(
        _CREATIVE_COMMONS_VARIANTS, [("3.0", "Unported"), ("4.0", "International")]
    ):
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in variant.split("-"))
        yield f"CC-{variant}-{version}", [
            f"CC {variant} {version}",
            f"Creative Commons {terms} {version} {jurisdiction} License",
        ]
