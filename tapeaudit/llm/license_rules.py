"""Signature rules for licence statements.

A rule is a regular expression over words: a space stands for whatever separates two words.
Each name of a licence gives rules from a precise statement to a bare mention, and general
statements follow. Of two detections, the one with the higher priority wins.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


#: Label, a word that every form of the name contains, and the name.
LICENCES = [
    ("0bsd", "0bsd", "0bsd|zero clause bsd"),
    ("afl-3.0", "academic", "academic free license( (version|v))? ?3( 0)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public license( (version|v))?( 3( 0)?)?"),
    ("apache-1.1", "apache", "apache (software )?license (version |v )?1 1"),
    ("apache-2.0", "apache", "apache (software )?license( (version |v ?)?2( 0)?)?"),
    ("apsl-2.0", "apple", "apple public source license( (version |v ?)?2( 0)?)?"),
    ("artistic-1.0", "artistic", "artistic license( (version |v ?)?1 0)?"),
    ("artistic-2.0", "artistic", "artistic license (version |v ?)?2( 0)?"),
    ("beerware", "beer", "beer ?ware license"),
    ("blueoak-1.0.0", "blue", "blue oak model license( 1 0 0)?"),
    ("bsd-1-clause", "bsd", "(1|one) clause bsd( license)?|bsd (1|one) clause( license)?"),
    ("bsd-2-clause", "bsd", "(2|two) clause bsd( license)?|bsd (2|two) clause( license)?|simplified bsd license|freebsd license"),
    ("bsd-3-clause", "bsd", "(3|three) clause bsd( license)?|bsd (3|three) clause( license)?|(new|modified|revised) bsd license"),
    ("bsd-4-clause", "bsd", "(4|four) clause bsd( license)?|bsd (4|four) clause( license)?|original bsd license"),
    ("bsl-1.0", "boost", "boost software license( (version |v ?)?1 0)?"),
    ("bsl-1.1", "business", "business source license( (version |v ?)?1 1)?"),
    ("cc-by-4.0", "attribution", "creative commons attribution 4 0( international)?( public)?( license)?"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial( [234] [05])?( international| unported)?( license)?"),
    ("cc-by-nc-nd", "attribution", "creative commons attribution non ?commercial no ?deriv(ative)?s( [234] [05])?( license)?"),
    ("cc-by-nc-sa", "attribution", "creative commons attribution non ?commercial share ?alike( [234] [05])?( license)?"),
    ("cc-by-nd", "attribution", "creative commons attribution no ?deriv(ative)?s( [234] [05])?( license)?"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike( [234] [05])?( international| unported)?( license)?"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cddl-1.0", "distribution", "common development and distribution license( (version |v ?)?1 [01])?"),
    ("cecill-2.1", "cecill", "cecill( free software)?( license)?( agreement)?( (version |v ?)?2( [01])?)?"),
    ("cpal-1.0", "common", "common public attribution license( (version |v ?)?1 0)?"),
    ("cpl-1.0", "common", "common public license( (version |v ?)?1 0)?"),
    ("ecl-2.0", "educational", "educational community license( (version |v ?)?2 0)?"),
    ("efl-2.0", "eiffel", "eiffel forum license( (version |v ?)?2)?"),
    ("epl-1.0", "eclipse", "eclipse public license( (version |v ?)?1 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license (version |v ?)?2( 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e( (version |v ?)?1 [12])?"),
    ("gfdl-1.3", "documentation", "(gnu )?free documentation license( (version |v ?)?1 [123])?"),
    ("gpl-1.0", "general", "(gnu )?general public license (version |v ?)1( 0)?"),
    ("gpl-2.0", "general", "(gnu )?general public license (version |v ?)2( 0)?"),
    ("gpl-3.0", "general", "(gnu )?general public license (version |v ?)3( 0)?"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("ijg", "jpeg", "independent jpeg group( s)? license"),
    ("ipl-1.0", "ibm", "ibm public license( (version |v ?)?1 0)?"),
    ("isc", "isc", "isc license"),
    ("lgpl-2.0", "library", "(gnu )?library general public license( (version |v ?)?2( 0)?)?"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public license( (version |v ?)?2 1)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public license (version |v ?)3( 0)?"),
    ("lppl-1.3c", "latex", "latex project public license( (version |v ?)?1 3c?)?"),
    ("mit", "mit", "mit license"),
    ("mit", "expat", "expat license"),
    ("mit-0", "attribution", "mit no attribution( license)?"),
    ("mpl-1.1", "mozilla", "mozilla public license (version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license( (version |v ?)?2( 0)?)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software license( (version |v ?)?2)?"),
    ("ncsa", "illinois", "university of illinois( ncsa)? open source license"),
    ("odbl-1.0", "database", "open (data commons open )?database license( (version |v ?)?1 0)?"),
    ("odc-by-1.0", "commons", "open data commons attribution license( (version |v ?)?1 0)?"),
    ("ofl-1.1", "font", "(sil )?open font license( (version |v ?)?1 1)?"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "software", "open software license( (version |v ?)?3 0)?"),
    ("pddl-1.0", "domain", "public domain dedication and license( (version |v ?)?1 0)?"),
    ("php-3.01", "php", "php license( (version |v ?)?3 01)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python", "python software foundation license( (version |v ?)?2)?"),
    ("qpl-1.0", "public", "q public license( (version |v ?)?1 0)?"),
    ("ruby", "ruby", "ruby license"),
    ("sspl-1.0", "server", "server side public license( (version |v ?)?1)?"),
    ("unicode", "unicode", "unicode (license agreement|terms of use|license v3)"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal", "universal permissive license( (version |v ?)?1 0)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c software( notice)?( and)? license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11 license"),
    ("zlib", "zlib", "zlib( libpng)? license"),
    ("zpl-2.1", "zope", "zope public license( (version |v ?)?2 1)?"),
]

V = " ?(version |v ?)?"
CC_VERSION = f"({V}[1-4] [05])?( international| unported)?( license)?"
BEFORE_4 = CC_VERSION.replace("[1-4]", "[1-3]")

#: The same for short forms, and for names without the version that tells licences apart.
SHORT_FORMS = [
    ("agpl-3.0", "agpl", f"(gnu )?agpl({V}3( 0)?)?"),
    ("agpl-3.0", "affero", f"(gnu )?affero gpl({V}3( 0)?)?"),
    ("apache-1.1", "apache", f"apache{V}1 1"),
    ("apache-2.0", "apache", f"apache{V}2 0( license)?|apache{V}2 license|apache licensed"),
    ("artistic-2.0", "artistic", f"artistic{V}2 0"),
    ("bsd", "bsd", "bsd( style| type)? (license|licensed)"),
    ("bsd-2-clause", "bsd", "bsd ?2( clause)? license"),
    ("bsd-3-clause", "bsd", "bsd ?3( clause)? license"),
    ("bsl-1.0", "boost", f"boost license({V}1 0)?"),
    ("bsl-1.1", "busl", f"busl({V}1 1)?"),
    ("cc-by", "cc", f"cc by{BEFORE_4}"),
    ("cc-by-4.0", "cc", f"cc by{V}4 0( international)?( license)?"),
    ("cc-by-nc", "cc", f"cc by nc{CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{CC_VERSION}"),
    ("cc-by", "creative", f"creative commons (by|attribution){BEFORE_4}"),
    ("cc-by-4.0", "creative", f"creative commons by{V}4 0( international)?( license)?"),
    ("cc-by-nc", "creative", f"creative commons by nc{CC_VERSION}"),
    ("cc-by-nc-nd", "creative", f"creative commons by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", "creative", f"creative commons by nc sa{CC_VERSION}"),
    ("cc-by-nd", "creative", f"creative commons by nd{CC_VERSION}"),
    ("cc-by-sa", "creative", f"creative commons by sa{CC_VERSION}"),
    ("cddl-1.0", "cddl", f"cddl({V}1 [01])?"),
    ("eupl-1.2", "eupl", f"eupl({V}1 [12])?"),
    ("gfdl-1.3", "fdl", f"(gfdl|gnu fdl)({V}1 [123])?"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("gpl", "general", "(gnu )?general public license"),
    ("gpl-1.0", "gpl", f"(gnu )?gpl{V}1( 0)?"),
    ("gpl-2.0", "gpl", f"(gnu )?gpl{V}2( 0)?"),
    ("gpl-3.0", "gpl", f"(gnu )?gpl{V}3( 0)?"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", f"(gnu )?lgpl{V}2( 0)?"),
    ("lgpl-2.1", "lgpl", f"(gnu )?lgpl{V}2 1"),
    ("lgpl-3.0", "lgpl", f"(gnu )?lgpl{V}3( 0)?"),
    ("lppl-1.3c", "lppl", f"lppl({V}1 3c?)?"),
    ("mit", "mit", "mit licensed|mit style license"),
    ("mpl-1.1", "mpl", f"mpl{V}1 1"),
    ("mpl-2.0", "mpl", f"mpl{V}2( 0)?"),
    ("mulanpsl-2.0", "mulan", f"mulan ?psl({V}2)?"),
    ("odbl-1.0", "odbl", f"odbl({V}1 0)?"),
    ("odc-by-1.0", "odc", f"odc by({V}1 0)?"),
    ("ofl-1.1", "ofl", f"sil ofl({V}1 1)?|ofl{V}1 1"),
    ("pddl-1.0", "pddl", f"pddl{V}1 0"),
    ("psf-2.0", "psf", f"psf license({V}2)?"),
    ("sspl-1.0", "sspl", f"sspl({V}1)?"),
]

#: Short forms that mean a licence only where something is put under it.
GRANTED_FORMS = [
    ("afl-3.0", "afl", f"afl({V}3 0)?"),
    ("apache-2.0", "apache", f"apache({V}2)?"),
    ("artistic-1.0", "artistic", f"artistic{V}1 0"),
    ("bsd", "bsd", "bsd"),
    ("cpl-1.0", "cpl", f"cpl({V}1 0)?"),
    ("ecl-2.0", "ecl", f"ecl({V}2 0)?"),
    ("epl-1.0", "epl", f"epl({V}1 0)?"),
    ("epl-2.0", "epl", f"epl{V}2( 0)?"),
    ("isc", "isc", "isc"),
    ("mit", "mit", "mit"),
    ("mpl-2.0", "mpl", "mpl"),
    ("ms-pl", "ms", "ms pl"),
    ("ms-rl", "ms", "ms rl"),
    ("ncsa", "ncsa", "ncsa"),
    ("ofl-1.1", "ofl", "ofl"),
    ("osl-3.0", "osl", f"osl({V}3 0)?"),
    ("upl-1.0", "upl", f"upl({V}1 0)?"),
    ("zlib", "zlib", "zlib"),
    ("zpl-2.1", "zpl", f"zpl({V}2 1)?"),
]

GRANT = "(licensed|released|distributed|available|published|provided) under( the)?( terms( and conditions)? of( the)?)?"
AGREE = "(subject to|governed by|according to|in compliance with|see)( the)?( terms of( the)?)?"

GENERAL = [
    Rule("cc-by-4.0", "creativecommons", "creativecommons org licenses by 4 0", 4, 1.0),
    Rule("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1234] [05]", 4, 1.0),
    Rule("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1234] [05]", 4, 1.0),
    Rule("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1234] [05]", 4, 1.0),
    Rule("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1234] [05]", 4, 1.0),
    Rule("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1234] [05]", 4, 1.0),
    Rule("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0", 4, 1.0),
    Rule("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 3, 0.9),
    Rule("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 3, 0.9),
    Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 3, 0.9),
    Rule("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 3, 0.9),
    Rule("public-domain", "domain", "(released|dedicated|placed) (in|into|to) the public domain", 2, 0.7),
    Rule("proprietary", "proprietary", "proprietary and confidential", 2, 0.7),
    Rule("proprietary", "unauthorized", "unauthorized (copying|reproduction|distribution|use) .{0,80}? ?prohibited", 2, 0.7),
    Rule("cc", "creative", "creative commons( license)?", 0, 0.4),
    Rule("copyright", "copyright", "copyright( c)? (19|20)[0-9][0-9]", 0, 0.3),
    Rule("reserved", "rights", "(some|no) rights reserved", 0, 0.3),
]


def signature_rules() -> list[Rule]:
    """All rules, most telling first."""
    rules = list(GENERAL)
    for label in dict.fromkeys(label for label, _, _ in LICENCES + SHORT_FORMS):
        rules.append(Rule(label, "spdx", f"spdx license identifier {label.translate({45: ' ', 46: ' '})}( only| or later)?", 5, 1.0))
    for label, keyword, name in LICENCES + SHORT_FORMS:
        rules += [Rule(label, keyword, f"{AGREE} ({name})", 3, 0.8), Rule(label, keyword, f"({name})", 1, 0.6)]
    rules += [Rule(label, keyword, f"{GRANT} ({name})", 4, 1.0) for label, keyword, name in LICENCES + SHORT_FORMS + GRANTED_FORMS]
    return sorted(rules, key=lambda rule: -rule.priority)
