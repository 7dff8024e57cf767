"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label, the text to match, and the fraction of words that may be substituted, inserted or deleted."""

    label: str
    wording: str
    tolerance: float = 0.0


# Names of the most common licenses, which must match exactly.
BASE_PHRASES = (
    LicenseTemplate("gpl", "gnu general public license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("mit", "mit license"),
)

# Additional license names, also matched exactly.
EXTRA_PHRASES = (
    LicenseTemplate("agpl", "gnu affero general public license"),
    LicenseTemplate("lgpl", "gnu lesser general public license"),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate("cc-by", "creative commons attribution"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
    LicenseTemplate("cc-by-nd", "cc by nd"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("cc0", "cc0 1.0"),
    LicenseTemplate("rights-reserved", "all rights reserved"),
)

NOTICE_TOLERANCE = 0.2

# A distinctive sentence from each license's standard notice. Notices get reworded, so these use fuzzy matching.
NOTICE_TEXTS = {
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the "
    "License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "mpl": "If a copy of the MPL was not distributed with this file, You can obtain one at "
    "https://mozilla.org/MPL/2.0/",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely",
}

NOTICES = tuple(
    LicenseTemplate(label, wording, NOTICE_TOLERANCE)
    for label, wording in NOTICE_TEXTS.items()
)

TEMPLATES = BASE_PHRASES + EXTRA_PHRASES + NOTICES
