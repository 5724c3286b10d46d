"""Phrases and notice templates used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A one-sentence license notice. Licenses in the same ``family`` have similar wording."""

    label: str
    family: str
    text: str


# License names, matched as consecutive words anywhere in a text.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard short notices and the opening sentences of the full license texts.
_NOTICES = {
    "all-rights-reserved": ["All rights reserved."],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "cc0": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
_GNU_VARIANTS = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_TERMS = {
    "by": "Attribution",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
}

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(label, "gnu", text)
        for label, variant in _GNU_VARIANTS.items()
        for text in (
            f"GNU {variant} General Public License",
            f"SPDX-License-Identifier: {label}",
            "you can redistribute it and/or modify it under the terms of the "
            f"GNU {variant} General Public License as published by the Free Software Foundation",
        )
    ),
    *(
        LicenseTemplate(f"cc-{variant}", "cc", text)
        for variant in _CC_VARIANTS
        for version in (2, 3, 4)
        for text in (
            f"CC {variant} {version}",
            f"Creative Commons {' '.join(map(_CC_TERMS.get, variant.split('-')))} {version}",
        )
    ),
)
