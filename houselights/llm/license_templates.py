"""Templates for common license texts and license notices.

``[[ ]]`` encloses an optional region, ``{{a|b}}`` matches one of the listed alternatives, and
``<<name:1-8>>`` matches any 1 to 8 words. Case, punctuation and line breaks are ignored.
"""

# Bare license names. A match means that the license is mentioned, not that it applies.
MENTIONS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_LICENSE = "{{license|licence}}"
_UNDER = "{{licensed|licenced|released|distributed|available}} under [[the terms of]] [[the]]"

# Creative Commons condition codes mapped to their full names.
_COMMONS_CONDITIONS = {
    "by": "Attribution",
    "by-sa": "Attribution {{ShareAlike|Share Alike}}",
    "by-nd": "Attribution {{NoDerivatives|NoDerivs}}",
    "by-nc": "Attribution {{NonCommercial|Non Commercial}}",
    "by-nc-sa": "Attribution {{NonCommercial|Non Commercial}} {{ShareAlike|Share Alike}}",
    "by-nc-nd": "Attribution {{NonCommercial|Non Commercial}} {{NoDerivatives|NoDerivs}}",
}


def _gnu_notices(code: str, variant: str, version: str) -> list[tuple[str, str]]:
    label = f"{code}-{float(version)}"
    name = f"GNU {variant} General Public {_LICENSE}"
    version_pattern = "{{" + f"version {version}|v{version}" + "}}"
    header = f"""is free software; you can redistribute it and/or modify it under the terms of
        the {name} [[as published by the Free Software Foundation]] [[either]] {version_pattern}
        [[of the License]] [[or (at your option) any later version]]"""
    return [(label, f"{_UNDER} {name} {version_pattern}"), (label, header)]


def _commons_notice(code: str, version: str) -> tuple[str, str]:
    return f"cc-{code}-{version}", f"[[{_UNDER}]] CC {code} {version}"


def _commons_notice_in_words(code: str, version: str) -> tuple[str, str]:
    full_name = f"Creative Commons {_COMMONS_CONDITIONS[code]} {version}"
    return (
        f"cc-{code}-{version}",
        full_name + " [[{{International|Unported}}]] [[License]]",
    )


NOTICES = (
    ("mit-notice", f"{_UNDER} MIT {_LICENSE}"),
    (
        "apache-2.0",
        f"{_UNDER} Apache {_LICENSE} " + """{{Version 2.0|v2.0|2.0}} [[(the "License");
        you may not use this <<work:1-3>> except in compliance with the License]]""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        {{v.|version}} 2.0""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "CC0 1.0 [[Universal]] [[Public Domain Dedication]]"),
    ("all-rights-reserved", "[[Copyright <<holder:1-10>>]] All rights reserved"),
    *_gnu_notices("gpl", "", "2"),
    *_gnu_notices("gpl", "", "3"),
    *_gnu_notices("lgpl", "Lesser", "2.1"),
    *_gnu_notices("lgpl", "Lesser", "3"),
    *_gnu_notices("agpl", "Affero", "3"),
    *(
        build_notice(code, version)
        for code in _COMMONS_CONDITIONS
        for version in ("3.0", "4.0")
        for build_notice in (_commons_notice, _commons_notice_in_words)
    ),
)

_COPYRIGHT = "[[Copyright <<holder:1-20>>]]"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [[(including the next paragraph)]] shall
    be included in all copies or substantial portions of the Software.
    The Software is provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    {{noninfringement|non-infringement}}. In no event shall <<holder:1-12>> be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
    The software is provided "as is" and <<holder:1-12>> {{disclaims|disclaim}} all warranties with
    regard to this software including all implied warranties of merchantability and fitness. In no
    event shall <<holder:1-12>> be liable for any special, direct, indirect, or consequential
    damages or any damages whatsoever resulting from loss of use, data or profits, whether in an
    action of contract, negligence or other tortious action, arising out of or in connection with
    the use or performance of this software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    <<bullet:0-1>> Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    <<bullet:0-1>> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

_BSD_NO_ENDORSEMENT = """<<bullet:0-1>> Neither the name of <<holder:1-12>> nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by <<holder:1-12>> "as is" and any
    {{express|expressed}} or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed. In no event
    shall <<holder:1-12>> be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""

FULL_TEXTS = (
    ("mit-text", f"{_COPYRIGHT} {_MIT}"),
    ("isc", f"{_COPYRIGHT} {_ISC}"),
    ("bsd-2-clause", f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
)

TEMPLATES = (*MENTIONS, *NOTICES, *FULL_TEXTS)
