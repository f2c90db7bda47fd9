"""Detection rules for licenses and rights statements, used by ``licenses.scan_licenses``.

Patterns match whole words in text normalized to lower-case words separated by single spaces, so
"GPL-3.0" becomes ``gpl 3 0``. Keywords act as a prefilter: a rule runs only on texts containing one
of its keywords, so every match must include one. Priority ties are broken by rule order, first wins.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    MENTION = 1
    NAME = 2
    NOTICE = 3
    DECLARATION = 4


CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.8,
    Priority.NOTICE: 0.95,
    Priority.DECLARATION: 1.0,
}


class Rule(NamedTuple):
    """A rule without a ``label`` only suppresses others. A ``base`` rule is always reported."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: Priority
    base: bool = False


def _build_rules(
    priority: Priority, *specs: tuple[str | None, str, str], base: bool = False
) -> list[Rule]:
    return [
        Rule(label, tuple(keywords.split()), pattern, priority, base)
        for label, keywords, pattern in specs
    ]


LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
OR_LATER = "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
GPL = f"(?:gnu )?general public {LICENSE}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}"
AGPL = f"(?:gnu )?affero general public {LICENSE}"
GFDL = f"(?:gnu )?free documentation {LICENSE}"
APACHE = f"apache (?:software )?{LICENSE}"
CC_BY = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
CC_VERSION = "(?: [1-4] [05])?"
CC_URL = "creativecommons org licenses"
SPDX = "spdx license identifier"

_BASE_RULES = _build_rules(
    Priority.MENTION,
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
    base=True,
)

_NEGATION_RULES = _build_rules(
    Priority.DECLARATION,
    (
        None,
        "licensed licenced",
        f"(?:not|no longer) licen[cs]ed under (?:[^ ]+ ){{1,6}}?{LICENSE}",
    ),
    (None, "covered", f"(?:not|no longer) covered by (?:[^ ]+ ){{1,6}}?{LICENSE}"),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with (?:[^ ]+ ){{1,6}}?{LICENSE}",
    ),
    (None, "gpl", "(?:not licen[cs]ed under|(?:in)?compatible with) the (?:gnu )?gpl"),
    (None, "gpl", "(?:non gpl|gpl (?:in)?compatible)"),
    (None, "domain", "not in the public domain"),
)

_SPDX_TAG_RULES = _build_rules(
    Priority.DECLARATION,
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{SPDX} agpl 3 0 or later"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{SPDX} lgpl 3 0 or later"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("zlib", "spdx", f"{SPDX} zlib"),
)

_LICENSE_TEXT_RULES = _build_rules(
    Priority.NOTICE,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "its contributors may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"is subject to the terms of the mozilla public {LICENSE} {VERSION_PREFIX}2 0",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    (
        "cc-by-nc",
        "unrestricted",
        f"permits unrestricted {NC} use distribution and reproduction",
    ),
    (
        "us-government",
        "copyright",
        "not subject to copyright protection in the united states",
    ),
    ("proprietary", "reproduced", "no part of this (?:[^ ]+ ){1,2}may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}prohibited",
    ),
)

_URL_RULES = _build_rules(
    Priority.NOTICE,
    ("cc-by", "creativecommons", f"{CC_URL} by{CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa{CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd{CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc{CC_VERSION}"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa{CC_VERSION}"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by (?:nc nd|nd nc){CC_VERSION}"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
)

_COPYLEFT_RULES = _build_rules(
    Priority.NAME,
    ("gpl-1.0", "general", f"{GPL} {VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL} {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{GPL} {VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "general",
        f"{GPL} (?:[^ ]+ ){{0,8}}{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{GPL} (?:[^ ]+ ){{0,8}}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("gpl-2.0", "general", f"version 2 of the {GPL}"),
    ("gpl-3.0", "general", f"version 3 of the {GPL}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?:v?| {VERSION_PREFIX})2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?:v?| {VERSION_PREFIX})3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "gpl gpl2 gplv2",
        f"gpl(?:v?| {VERSION_PREFIX})2(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gpl3 gplv3",
        f"gpl(?:v?| {VERSION_PREFIX})3(?: 0)? {OR_LATER}",
    ),
    (
        "gpl",
        "gnu",
        f"gnu (?:gpl|(?:general )?public {LICENSE})(?! {VERSION_PREFIX}[1-3] )",
    ),
    ("gpl", "gnu", "licence publique g[éÉe]n[éÉe]rale gnu"),
    ("gpl", "gnu", "licencia p[úÚu]blica general (?:de )?gnu"),
    ("lgpl", "lesser library", LGPL),
    ("lgpl-2.0", "lesser library", f"{LGPL} {VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{LGPL} {VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser library", f"{LGPL} {VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "lesser library",
        f"{LGPL} (?:[^ ]+ ){{0,8}}{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{LGPL} (?:[^ ]+ ){{0,8}}{VERSION_PREFIX}2 1 {OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser library",
        f"{LGPL} (?:[^ ]+ ){{0,8}}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?:v?| {VERSION_PREFIX})2 1"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl(?:v?| {VERSION_PREFIX})3(?: 0)?"),
    ("agpl", "affero", AGPL),
    ("agpl-3.0", "affero", f"{AGPL} {VERSION_PREFIX}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{AGPL} (?:[^ ]+ ){{0,8}}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl(?:v?| {VERSION_PREFIX})3(?: 0)?"),
    ("gfdl", "documentation", GFDL),
    ("gfdl-1.2", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 3"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 1"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}2(?: 0)?",
    ),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}2 0"),
    ("eupl", "european", f"european union public {LICENSE}"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 2",
    ),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("osl", "software", f"open software {LICENSE} {VERSION_PREFIX}[1-3] [01]"),
    ("qpl", "q", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("cecill", "cecill", f"(?:{LICENSE} cecill(?! [bc] )|cecill {LICENSE})"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
)

_PERMISSIVE_RULES = _build_rules(
    Priority.NAME,
    ("mit", "mit", f"mit (?:style )?{LICENSE}d?"),
    (
        "mit",
        "mit",
        f"(?:{LICENSE}|licen[cs]ed under(?: the)?) mit(?! 0 | no attribution )",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit", f"(?:mit no attribution|{LICENSE} mit 0)"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("apache", "apache", APACHE),
    ("apache-1.1", "apache", f"{APACHE} {VERSION_PREFIX}1 1"),
    ("apache-2.0", "apache", f"{APACHE} {VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSE}|under(?: the)?) apache {VERSION_PREFIX}2(?: 0)?",
    ),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE}d?"),
    ("0bsd", "bsd 0bsd", f"(?:0bsd|zero clause bsd|bsd zero clause)(?: {LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"original bsd {LICENSE}"),
    ("isc", "isc", f"(?:isc {LICENSE}|{LICENSE} isc)"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    (
        "artistic",
        "artistic",
        f"(?:perl|under the(?: terms of the)?) artistic {LICENSE}(?! {VERSION_PREFIX}[12] )",
    ),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}2 0"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("php", "php", f"php {LICENSE} {VERSION_PREFIX}3 01?"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {LICENSE}"),
)

_CONTENT_AND_DATA_RULES = _build_rules(
    Priority.NAME,
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", f"cc by sa{CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by (?:nc nd|nd nc){CC_VERSION}"),
    ("cc-by", "commons", f"{CC_BY}{CC_VERSION}"),
    ("cc-by-sa", "commons", f"{CC_BY} {SA}{CC_VERSION}"),
    ("cc-by-nd", "commons", f"{CC_BY} {ND}{CC_VERSION}"),
    ("cc-by-nc", "commons", f"{CC_BY} {NC}{CC_VERSION}"),
    ("cc-by-nc-sa", "commons", f"{CC_BY} {NC} {SA}{CC_VERSION}"),
    ("cc-by-nc-nd", "commons", f"{CC_BY} {NC} {ND}{CC_VERSION}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les m[êÊe]mes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "compartirigual compartir",
        "(?:atribuci[óÓo]n|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "nocomercial comercial",
        "(?:atribuci[óÓo]n|reconocimiento) no ?comercial",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    ("odbl", "database odbl", f"(?:open database {LICENSE}|odbl)"),
    ("odc-by", "commons odc", f"(?:open data commons attribution {LICENSE}|odc by)"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte (?:etalab|open licence|2 0)"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"(?:free art {LICENSE}|licence art libre)"),
    ("opl", "publication", f"open publication {LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
)

_RESTRICTED_RULES = _build_rules(
    Priority.NAME,
    ("sspl", "server", f"server side public {LICENSE}"),
    ("busl-1.1", "business", f"business source {LICENSE}(?: {VERSION_PREFIX}1 1)?"),
    ("elastic", "elastic", f"elastic {LICENSE}(?: {VERSION_PREFIX}2 0)?"),
    ("commons-clause", "commons", f"commons clause {LICENSE} condition"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{NC}|shield|strict|small business|free trial)",
    ),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) open ?rail(?: m)?",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    (
        "proprietary",
        "confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "no-mining",
        "mining",
        "(?:including|reserves) (?:[^ ]+ ){0,3}for text and data mining",
    ),
)

_MENTION_RULES = _build_rules(
    Priority.MENTION,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "reserved",
        "reservados",
        "(?:todos los derechos reservados|reservados todos los derechos)",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrze[żŻz]one"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("creative-commons", "commons", f"creative commons {LICENSE}d?"),
    (
        "public-domain",
        "domain",
        "(?:work|file|code|image|text) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{NC} use only",
    ),
    ("research-only", "purposes", "for (?:academic|research) purposes only"),
    ("gpl", "gpl", f"(?:under the gpl|gpl {LICENSE}d?)"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
)

RULES = (
    *_NEGATION_RULES,
    *_SPDX_TAG_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_COPYLEFT_RULES,
    *_PERMISSIVE_RULES,
    *_CONTENT_AND_DATA_RULES,
    *_RESTRICTED_RULES,
    *_BASE_RULES,
    *_MENTION_RULES,
)
