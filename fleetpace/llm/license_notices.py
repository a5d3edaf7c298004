"""Templates for common licence notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Short references and excerpts from standard licence notices, keyed by SPDX identifier.
_NOTICES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "in the documentation and/or other materials provided with the distribution. 3. Neither the name of the "
        "copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# GNU licence names and versions, keyed by SPDX identifier.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Creative Commons licence names, keyed by code.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_notice_templates() -> list[tuple[str, str]]:
    notices = dict(_NOTICES)
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        notices[spdx_id] = [
            f"GNU {name}, version {version}",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, either version "
            f"{version} of the License",
        ]
    for code, name in _CREATIVE_COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
            ]
    return [
        (spdx_id, text)
        for spdx_id, texts in notices.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]


def standard_notices(spark: SparkSession) -> DataFrame:
    """Return ``(license, text)`` templates for common open licences and all-rights-reserved notices."""
    templates = _build_notice_templates()
    literals = (F.lit(value) for template in templates for value in template)
    return spark.range(1, numPartitions=1).select(
        F.stack(F.lit(len(templates)), *literals).alias("license", "text")
    )
