"""Common licence notices as (label, template text) pairs. Braces mark required key phrases."""

# Phrases that suggest licence terms wherever they appear in a document.
MARKER_PHRASES = (
    ("cc-by", "{CC BY}"),
    ("gpl", "{General Public License}"),
    ("reserved", "{All rights reserved}"),
)

# Standard licence headers, opening sentences and common short forms.
LICENSE_NOTICES = (
    ("agpl", "the {GNU Affero General Public License}"),
    ("apache-2.0", "under the {Apache License, Version 2.0}"),
    ("apache-2.0", "under the {Apache 2.0} License"),
    ("apache-2.0", "SPDX-License-Identifier: {Apache-2.0}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    ("cc-by", "under a {Creative Commons Attribution 4.0} International License"),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    ("cc0", "{CC0 1.0} Universal"),
    ("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
        "as published by the Free Software Foundation; either {version 2} of the License",
    ),
    ("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
        "as published by the Free Software Foundation, either {version 3} of the License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}, provided that the above copyright notice",
    ),
    ("lgpl", "the {GNU Lesser General Public License}"),
    ("mit", "under the {MIT License}"),
    ("mit", "SPDX-License-{Identifier: MIT}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    ("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
