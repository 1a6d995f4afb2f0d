"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text that assigns ``label`` to documents containing it. Short texts must match exactly."""

    name: str
    label: str
    text: str


# Short phrases that name a licence family or reserve all rights.
BASE_PHRASES = (
    Template("cc by", "cc-by", "cc by"),
    Template("general public license", "gpl", "general public license"),
    Template("all rights reserved", "reserved", "all rights reserved"),
)

# Common names of public licences.
LICENSE_NAMES = (
    Template("agpl name", "agpl", "GNU Affero General Public License"),
    Template("apache name", "apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by name", "cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    Template("cc0 name", "cc0", "CC0 1.0 Universal"),
    Template("gpl-2 name", "gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3 name", "gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl name", "lgpl", "GNU Lesser General Public License"),
    Template("mit name", "mit", "the MIT License"),
    Template("mpl name", "mpl", "Mozilla Public License"),
)

# The opening sentences of the notices that these licences ask authors to include.
LICENSE_NOTICES = (
    Template(
        "apache notice",
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd notice",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    Template(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "isc notice",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mit notice",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
