"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.session import create_small_dataframe

# Many files reserve all rights and then grant a licence, so this match is only a fallback.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The names used for each licence in licence notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3 license"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0 license", "Creative Commons Attribution 4.0 License"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0 license",
        "Creative Commons Attribution-NonCommercial 4.0 License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0 license",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0 license",
        "Creative Commons Attribution-ShareAlike 4.0 License",
    ],
    "CC0-1.0": ["CC0 1.0 license", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3 license"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3 license"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "Unlicense": ["Unlicense"],
}

# Grant statements, with a placeholder for the licence name.
_GRANT_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the terms of the {}",
    "This software and its source code are distributed under the {}",
)

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_GNU_TEMPLATE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {kind} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)

# Key passages from the licence texts and their standard headers.
_PASSAGES = {
    "AGPL-3.0": _GNU_TEMPLATE.format(
        work="program", kind="Affero General", version="3"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": (
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ),
    "GPL-2.0": _GNU_TEMPLATE.format(work="program", kind="General", version="2"),
    "GPL-3.0": _GNU_TEMPLATE.format(work="program", kind="General", version="3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_TEMPLATE.format(
        work="library", kind="Lesser General", version="2.1"
    ),
    "LGPL-3.0": _GNU_TEMPLATE.format(
        work="library", kind="Lesser General", version="3"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``licence`` and ``text`` columns."""
    templates = list(_PASSAGES.items())
    for licence, names in _LICENCE_NAMES.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        templates += [
            (licence, grant.format(name))
            for name in names
            for grant in _GRANT_TEMPLATES
        ]
    return create_small_dataframe(spark, templates, "licence string, text string")
