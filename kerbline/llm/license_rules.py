"""Built-in license detection rules: text and names of public licenses, labelled with SPDX-style identifiers.

Patterns match normalised words, so "GPL-2.0+" becomes ``gpl 2 0`` and ``license`` also matches "licence". Rules
are listed in priority order: license text excerpts, versioned names, other names, general rights
statements, and bare mentions.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A regular expression over normalised words, with the ``label`` and ``confidence`` assigned to a match."""

    label: str
    pattern: str
    confidence: float


def _rules(confidence: float, *entries: tuple[str, str]) -> list[Rule]:
    return [Rule(label, pattern, confidence) for label, pattern in entries]


# Literal phrases that are always reported, wherever they occur.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Regex fragments for version prefixes and other wording common to many license notices.
VERSION_PREFIX = "(?:version |ver |v ?)?"
FSF_VERSION_PREFIX = (
    f"(?:as published by the free software foundation )?(?:either )?{VERSION_PREFIX}"
)
OR_LATER = (
    "(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"
)
CC = "creative commons (?:license )?attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"

_LICENSE_TEXT = _rules(
    1.0,
    ("agpl-3.0", "users interacting with it remotely through a computer network"),
    (
        "apache-2.0",
        "you may obtain a copy of the license at https? www apache org licenses license 2 0",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation (?:asf )?under one or more contributor",
    ),
    ("apache-1.1", "the names apache and apache software foundation must not be used"),
    (
        "artistic",
        "the copyright holder maintains some (?:semblance of )?artistic control",
    ),
    ("beerware", "you can buy me a beer in return"),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-3-clause",
        r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsl-1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    ("busl-1.1", "the licensor may make an additional use grant"),
    (
        "cc0-1.0",
        r"to the extent possible under law (?:\S+ ){1,12}?ha(?:s|ve) waived all copyright",
    ),
    (
        "commons-clause",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("fsful", "the free software foundation gives unlimited permission to copy"),
    ("gfdl", "with no invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        "permission to use copy modify and distribute this software and its documentation for any purpose",
    ),
    (
        "isc",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    ),
    ("json", "the software shall be used for good not evil"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "to deal with the software without restriction"),
    ("ofl", "neither the font software nor any of its individual components"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("perl", "under the same terms as perl(?: 5)? itself"),
    ("php", "this product includes php software freely available from"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("blessing", "may you share freely never taking more than you give"),
    (
        "sspl-1.0",
        "you must make the service source code available via network download",
    ),
    ("unicode", "any person obtaining a copy of the unicode data files"),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "shall not be used in advertising or otherwise to promote the sale use or other dealings",
    ),
    ("zlib", "altered source versions must be plainly marked as such"),
)

_GNU = _rules(
    0.95,
    (
        "agpl-3.0-or-later",
        f"(?:gnu )?affero general public license {FSF_VERSION_PREFIX}3{OR_LATER}",
    ),
    (
        "agpl-3.0",
        f"(?:gnu )?affero general public license {FSF_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-1.0", f"affero general public license {VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0-or-later", f"agpl {VERSION_PREFIX}3{OR_LATER}"),
    ("agpl-3.0", f"(?:gnu )?agpl {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3"),
    (
        "lgpl-3.0-or-later",
        f"(?:gnu )?lesser general public license {FSF_VERSION_PREFIX}3{OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        f"(?:gnu )?lesser general public license {FSF_VERSION_PREFIX}2 1{OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        f"(?:gnu )?library general public license {FSF_VERSION_PREFIX}2{OR_LATER}",
    ),
    (
        "lgpl-3.0",
        f"(?:gnu )?lesser general public license {FSF_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", f"(?:gnu )?lesser general public license {FSF_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.0",
        f"(?:gnu )?library general public license {FSF_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3.0-or-later", f"lgpl {VERSION_PREFIX}3{OR_LATER}"),
    ("lgpl-2.1-or-later", f"lgpl {VERSION_PREFIX}2 1{OR_LATER}"),
    ("lgpl-3.0", f"(?:gnu )?lgpl {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", f"(?:gnu )?lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.0", f"(?:gnu )?lgpl {VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-3.0", "lgplv3"),
    ("lgpl-2.1", "lgplv2 1"),
    (
        "gpl-3.0-or-later",
        f"(?:gnu )?general public license {FSF_VERSION_PREFIX}3{OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        f"(?:gnu )?general public license {FSF_VERSION_PREFIX}2{OR_LATER}",
    ),
    (
        "gpl-1.0-or-later",
        f"(?:gnu )?general public license {FSF_VERSION_PREFIX}1{OR_LATER}",
    ),
    ("gpl-3.0", f"(?:gnu )?general public license {FSF_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", f"(?:gnu )?general public license {FSF_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-1.0", f"(?:gnu )?general public license {FSF_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-3.0", "version 3 of the gnu general public license"),
    ("gpl-2.0", "version 2 of the gnu general public license"),
    ("gpl-3.0-or-later", f"gpl {VERSION_PREFIX}3{OR_LATER}"),
    ("gpl-2.0-or-later", f"gpl {VERSION_PREFIX}2{OR_LATER}"),
    ("gpl-3.0", f"(?:gnu )?gpl {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", f"(?:gnu )?gpl {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", "gplv2"),
    ("gfdl-1.3", f"(?:gnu )?free documentation license {VERSION_PREFIX}1 3"),
    ("gfdl-1.2", f"(?:gnu )?free documentation license {VERSION_PREFIX}1 2"),
    ("gfdl-1.1", f"(?:gnu )?free documentation license {VERSION_PREFIX}1 1"),
    ("classpath-exception", "classpath exception"),
    ("gcc-exception", "gcc runtime library exception"),
    ("font-exception", "if you create a document which uses this font"),
    ("llvm-exception", "llvm exceptions?"),
)

_CREATIVE_COMMONS = _rules(
    0.95,
    ("cc-by-nc-nd", f"{CC} {NC} {ND}"),
    ("cc-by-nc-sa", f"{CC} {NC} {SA}"),
    ("cc-by-nc", f"{CC} {NC}"),
    ("cc-by-nd", f"{CC} {ND}"),
    ("cc-by-sa", f"{CC} {SA}"),
    ("cc-by", CC),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons org licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("cc0-1.0", "creative commons (?:cc0|zero)"),
    ("cc0-1.0", "cc0 (?:1 0|license|public domain)"),
    ("cc-pdm-1.0", "creativecommons org publicdomain mark"),
    ("cc-pdm-1.0", "public domain mark"),
    ("cc-by-nc-nd", "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?"),
    (
        "cc-by-nc-sa",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by", "creative commons namensnennung"),
    (
        "cc-by-nc-nd",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale partage dans les mêmes",
    ),
    (
        "cc-by-nc",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-nd", "(?:creative commons )?attribution pas de modification"),
    ("cc-by-sa", "(?:creative commons )?attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc-nd",
        "(?:atribución|reconocimiento) nocomercial sin ?(?:derivadas|obra ?derivada)",
    ),
    ("cc-by-nc-sa", "(?:atribución|reconocimiento) nocomercial compartir ?igual"),
    ("cc-by-nc", "(?:atribución|reconocimiento) nocomercial"),
    ("cc-by-sa", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by", "creative commons (?:atribución|reconocimiento)"),
)

_VERSIONED_NAMES = _rules(
    0.95,
    ("afl-3.0", f"academic free license {VERSION_PREFIX}3 0"),
    ("afl-2.1", f"academic free license {VERSION_PREFIX}2 1"),
    ("apache-2.0", f"apache (?:software )?license {VERSION_PREFIX}2(?: 0)?"),
    (
        "apache-2.0",
        f"(?:under|under the|identifier|license) apache {VERSION_PREFIX}2 0",
    ),
    ("apache-2.0", f"apache {VERSION_PREFIX}2(?: 0)? license"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-1.1", f"apache (?:software )?license {VERSION_PREFIX}1 1"),
    ("apsl-2.0", f"apple public source license {VERSION_PREFIX}2 0"),
    ("artistic-2.0", f"artistic license {VERSION_PREFIX}2 0"),
    ("artistic-1.0", f"artistic license {VERSION_PREFIX}1 0"),
    ("blueoak-1.0.0", "blue oak model license"),
    ("0bsd", "(?:zero|0) clause bsd(?: license)?"),
    ("0bsd", "bsd (?:zero|0) clause"),
    ("bsd-2-clause-patent", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd (?:2|two) clause"),
    ("bsd-2-clause", "(?:2 clause|two clause|simplified) bsd(?: license)?"),
    ("bsd-2-clause", "freebsd license"),
    ("bsd-3-clause-clear", "clear bsd license"),
    ("bsd-3-clause", "bsd (?:3|three) clause"),
    ("bsd-3-clause", "(?:3|three) clause bsd(?: license)?"),
    ("bsd-3-clause", "(?:new|modified|revised) bsd license"),
    ("bsd-4-clause", "bsd (?:4|four) clause"),
    ("bsd-4-clause", "(?:4 clause|four clause|original) bsd license"),
    ("bsl-1.0", "boost software license"),
    ("busl-1.1", "business source license"),
    (
        "cddl-1.1",
        f"common development and distribution license (?:cddl )?{VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        f"common development and distribution license (?:cddl )?{VERSION_PREFIX}1 0",
    ),
    ("cdla-permissive", "community data license agreement permissive"),
    ("cdla-sharing", "community data license agreement sharing"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("cecill-2.1", f"cecill (?:license )?{VERSION_PREFIX}2 1"),
    ("cpal-1.0", "common public attribution license"),
    ("cpl-1.0", f"common public license {VERSION_PREFIX}1 0"),
    ("dl-de-by-2.0", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz deutschland (?:– )?zero"),
    ("ecl-2.0", f"educational community license {VERSION_PREFIX}2 0"),
    ("elastic-2.0", f"elastic license {VERSION_PREFIX}2(?: 0)?"),
    ("epl-2.0", f"eclipse public license {VERSION_PREFIX}2 0"),
    ("epl-1.0", f"eclipse public license {VERSION_PREFIX}1 0"),
    ("epl-2.0", "(?:identifier|legal|under the) epl 2 0"),
    ("etalab-2.0", f"license ouverte (?:open license )?{VERSION_PREFIX}2 0"),
    ("eupl-1.2", f"european union public license (?:eupl )?{VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"european union public license (?:eupl )?{VERSION_PREFIX}1 1"),
    ("eupl-1.2", f"eupl {VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"eupl {VERSION_PREFIX}1 1"),
    ("lppl-1.3", f"latex project public license (?:either )?{VERSION_PREFIX}1 3[a-c]?"),
    ("mit-0", "mit no attribution(?: license)?"),
    ("mpl-2.0", f"mozilla public license {VERSION_PREFIX}2 0"),
    ("mpl-1.1", f"mozilla public license {VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"mpl {VERSION_PREFIX}2 0"),
    ("mpl-1.1", f"mpl {VERSION_PREFIX}1 1"),
    ("mulanpsl-2.0", f"mulan (?:psl|permissive software license) {VERSION_PREFIX}2"),
    ("odbl-1.0", "open database license"),
    ("odc-by-1.0", "open data commons attribution license"),
    ("ofl-1.1", f"(?:sil )?open font license {VERSION_PREFIX}1 1"),
    ("ogl-uk-3.0", f"open government license {VERSION_PREFIX}3(?: 0)?"),
    ("ogl-canada", "open government license (?:– )?canada"),
    ("osl-3.0", f"open software license {VERSION_PREFIX}3 0"),
    ("pddl-1.0", "public domain dedication (?:and )?license"),
    ("php-3.01", "version 3 01 of the php license"),
    ("polyform-noncommercial", "polyform noncommercial license"),
    ("polyform-small-business", "polyform small business license"),
    ("psf-2.0", "python software foundation license"),
    ("sspl-1.0", "server side public license"),
    ("upl-1.0", "universal permissive license"),
    ("zpl-2.1", f"zope public license (?:zpl )?{VERSION_PREFIX}2 1"),
)

_NAMES = _rules(
    0.85,
    ("agpl", "(?:gnu )?affero (?:general public license|gpl)"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public license"),
    ("gpl", "(?:gnu )?general public license"),
    ("gpl", "gnu (?:public license|gpl)"),
    ("gfdl", "(?:gnu )?free documentation license"),
    ("afl", "academic free license"),
    ("apache", "apache (?:software )?license"),
    ("artistic", "(?:perl|the|clarified) artistic license"),
    ("beerware", "beer ?ware license"),
    ("cddl", "common development and distribution license"),
    ("cern-ohl", "cern (?:open hardware license|ohl)"),
    ("cpol", "code project open license"),
    ("edl", "eclipse distribution license"),
    ("epl", "eclipse public license"),
    ("erlpl", "erlang public license"),
    ("eupl", "european union public license"),
    ("fal", "free art license"),
    ("fal", "license art libre"),
    ("ftl", "freetype (?:project )?license"),
    ("hippocratic", "hippocratic license"),
    ("hpnd", "historical permission notice and disclaimer"),
    ("ipl", "ibm public license"),
    ("isc", "isc license"),
    ("isc", "license (?:identifier )?isc"),
    ("lppl", "latex project public license"),
    ("mit", "mit (?:x11 |expat |style )?license"),
    ("mit", "(?:license|licenses|license identifier|licensed under) mit"),
    ("mit", "expat license"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("nasa", "nasa open source agreement"),
    ("ncsa", "ncsa open source license"),
    ("npl", "netscape public license"),
    ("ofl", "(?:sil )?open font license"),
    ("ogl", "open government license"),
    ("oldap", "openldap public license"),
    ("opl", "open publication license"),
    ("openrail", "open ?rail(?: m)? license"),
    ("openssl", "openssl license"),
    ("php", "php license"),
    ("postgresql", "postgresql license"),
    ("qpl", "q public license"),
    ("rpl", "reciprocal public license"),
    ("ruby", "ruby (?:s )?license"),
    ("sleepycat", "sleepycat (?:public )?license"),
    ("unlicense", "(?:the|identifier|license) unlicense"),
    ("vim", "vim license"),
    ("w3c", "w3c (?:software|document|software and document) (?:notice and )?license"),
    ("wtfpl", "wtfpl"),
    ("x11", "x11 license"),
    ("zlib", "zlib (?:libpng )?license"),
)

_STATEMENTS = _rules(
    0.7,
    (
        "no-training",
        r"not be used (?:for|to) train(?:ing)? (?:\S+ ){0,3}?(?:ai|machine learning|language) models",
    ),
    (
        "no-training",
        "text and data mining (?:is prohibited|rights are reserved|ai training)",
    ),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", "end user license agreement"),
    (
        "proprietary",
        r"unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,10}?is strictly prohibited",
    ),
    (
        "reserved",
        "no part of this (?:publication|book|work|document|site|website) may be reproduced",
    ),
    ("reserved", "may not be published broadcast rewritten or redistributed"),
    (
        "reserved",
        r"reproduced (?:\S+ ){0,12}?without (?:the )?(?:prior |express ){0,2}written permission",
    ),
    ("reserved", "all rights reserved"),
    ("reserved", "alle rechte vorbehalten"),
    ("reserved", "alle rechten voorbehouden"),
    ("reserved", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    ("reserved", "todos los derechos reservados"),
    ("reserved", "todos os direitos reservados"),
    ("reserved", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "wszelkie prawa zastrzeżone"),
    ("non-commercial", f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)",
    ),
    ("research-only", "for (?:academic )?research purposes only"),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    (
        "public-domain",
        "this (?:work|file|code|software|text|image) is in the public domain",
    ),
    ("public-domain", "work of the (?:united states|u s) (?:federal )?government"),
    ("public-domain", "no known copyright restrictions"),
)

_MENTIONS = _rules(
    0.4,
    ("agpl", "agpl"),
    ("lgpl", "lgpl"),
    ("gpl", "(?:under|under the|license) gpl"),
    ("gfdl", "gfdl"),
    ("bsd", "bsd (?:style )?license"),
    ("cddl", "cddl"),
    ("cecill", "cecill"),
    ("creative-commons", "creative commons"),
    ("creative-commons", "some rights reserved"),
    ("eupl", "eupl"),
    ("odbl-1.0", "odbl"),
    ("copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
)

RULES = (
    *_LICENSE_TEXT,
    *_GNU,
    *_CREATIVE_COMMONS,
    *_VERSIONED_NAMES,
    *_NAMES,
    *_STATEMENTS,
    *_MENTIONS,
)
