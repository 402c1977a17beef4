"""Default notice templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """The text of a license notice. Matching is fuzzy if ``key_phrases`` are given, and exact otherwise."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a license family wherever they appear.
PHRASE_TEMPLATES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# SPDX identifiers mapped to the license names used in one-line notices.
_NAMES = {
    "agpl-3.0": ("GNU Affero General Public License, version 3",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause License",),
    "bsd-3-clause": ("BSD 3-Clause License",),
    "cc-by-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "cc-by-nc-sa-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "cc-by-nd-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "cc-by-sa-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "cc0-1.0": ("CC0 1.0",),
    "gpl-2.0": ("GNU General Public License, version 2",),
    "gpl-3.0": ("GNU General Public License, version 3",),
    "isc": ("ISC License",),
    "lgpl-3.0": ("GNU Lesser General Public License, version 3",),
    "mit": ("MIT License",),
    "mpl-2.0": ("Mozilla Public License 2.0",),
}

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software"
    " Foundation, either version {} of the License"
)
_GNU_LICENCES = (
    ("agpl-3.0", "GNU Affero General Public License", 3),
    ("gpl-2.0", "GNU General Public License", 2),
    ("gpl-3.0", "GNU General Public License", 3),
    ("lgpl-3.0", "GNU Lesser General Public License", 3),
)

# One-line notices, and the grant clauses of standard license texts and headers.
NOTICE_TEMPLATES = (
    *(
        Template(label, f"under the {name}", (name,))
        for label, names in _NAMES.items()
        for name in names
    ),
    *(
        Template(label, _GNU_NOTICE.format(name, version), (name, f"version {version}"))
        for label, name, version in _GNU_LICENCES
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
