"""Default license notices and names for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the required phrases that a passage must contain to match it."""

    label: str
    text: str
    required: tuple[str, ...] = ()


# License names, matched anywhere in a text, mapped to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The opening words of the standard notices published by each license steward, plus common short forms.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        ("apache", "2.0"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("gnu general public",),
    ),
    LicenseTemplate(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        ("lesser general public",),
    ),
    LicenseTemplate(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
        ("affero general public",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ("cc by 4",)),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by-sa",)),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by-nc",)),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by-nd",)),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4",),
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike 4.0 International",
        ("attribution-sharealike",),
    ),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        ("noncommercial",),
    ),
    LicenseTemplate("proprietary", "All rights reserved.", ("all rights reserved",)),
)
