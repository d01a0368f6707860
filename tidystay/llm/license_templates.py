"""Default text templates for licence detection, used when no custom templates are provided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidystay.operators.reshape import explode_rows

# (label, licence name) pairs. A name matches only when its words appear consecutively.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# (label, excerpt) pairs with distinctive lines from public licence texts and their standard notices.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    (
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def default_templates(spark: SparkSession) -> DataFrame:
    """Return ``PHRASES`` and ``NOTICES`` as a DataFrame with columns ``label``, ``text`` and ``is_phrase``."""
    rows = (
        {"label": label, "text": text, "is_phrase": templates is PHRASES}
        for templates in (PHRASES, NOTICES)
        for label, text in templates
    )
    return spark.range(0, 1, numPartitions=1).select(explode_rows(rows))
