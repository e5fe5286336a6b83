"""Default templates for the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A labeled license text to search for.

    A notice matches a block that contains enough of its distinct words. A phrase requires all its words, consecutively.
    """

    label: str
    text: str
    is_phrase: bool = False


PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by", is_phrase=True),
    LicenseTemplate("gpl", "general public license", is_phrase=True),
    LicenseTemplate("reserved", "all rights reserved", is_phrase=True),
)

# Typical one-line notices for common public licenses, plus a distinctive sentence from their standard texts.
_NOTICES = {
    "agpl": ("GNU Affero General Public License",),
    "apache": (
        "Licensed under the Apache License",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "cc-by": ("Licensed under a Creative Commons Attribution License",),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0 Universal Public Domain Dedication",),
    "gpl": (
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

DEFAULT_TEMPLATES = (
    *PHRASE_TEMPLATES,
    *(
        LicenseTemplate(label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
)
