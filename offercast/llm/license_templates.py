"""The names and standard notices of common public licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for detecting a licence. All key phrases must match; without any, the full text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family anywhere in a document.
FAMILY_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer."
)


def _build_gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, ...]:
    notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    phrases = name, f"version {version}"
    return LicenseTemplate(label, notice, phrases), LicenseTemplate(
        label, f"{name}, version {version}", phrases
    )


def _build_creative_commons_templates(
    code: str, name: str
) -> tuple[LicenseTemplate, ...]:
    variants = f"CC {code}", f"Creative Commons {name}"
    return tuple(
        LicenseTemplate(f"cc-{code}-{v}", f"{variant} {v}")
        for v in ("3.0", "4.0")
        for variant in variants
    )


TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0", "Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenseTemplate("apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    LicenseTemplate(
        "bsd",
        _BSD_CLAUSES,
        ("source and binary forms", "modification, are permitted", "must retain"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("without fee is hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    *_build_creative_commons_templates("by", "Attribution"),
    *_build_creative_commons_templates("by-sa", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("by-nd", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("by-nc", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
