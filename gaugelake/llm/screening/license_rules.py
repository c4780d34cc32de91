"""Hand-written detection rules for licenses and rights statements.

Each line has a label, the keywords that trigger the rule, and a regular expression. The regex runs
on normalized text (lowercase words separated by single spaces), so "Apache-2.0" becomes
``apache 2 0``. It must match whole words, and every match must contain one of the keywords.

Rules may overlap freely. A match inside a longer one is dropped, so "lesser general public license"
needs no guard against "general public license". Otherwise the higher priority wins, and ties on
identical spans go to the rule that is listed first.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule priority by type of evidence, from weakest to strongest."""

    MENTION = 1
    WORDING = 2
    NAME = 3
    ADDRESS = 4
    TAG = 5
    DENIAL = 6


CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.WORDING: 0.8,
    Priority.NAME: 0.9,
    Priority.ADDRESS: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}


class Rule(NamedTuple):
    """A detection rule. ``DENIAL`` matches suppress others and are not reported themselves."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: Priority


_SHORTHANDS = {
    "LICENSED": "licen[sc]ed",
    "LICENSE": "licen[sc]e",
    "VERSION": "(version |ver |v ?)?",
    "SPDX": "spdx license identifier",
    "LATER": "(or (at your option )?(any )?(later|newer|higher)( version)?)",
    "FSF": "as published by the free software foundation( either)?",
    "CC": "(cc|creative commons)",
    "BY": "(by|attribution)",
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv(s|atives|ative works))",
    "SA": "(sa|share ?alike)",
}

_DENIALS = """
none  mit                      (not|never|no longer) (LICENSED|released|distributed|available) under (the |an )?mit( LICENSE)?
none  apache                   (not|never|no longer) (LICENSED|released|distributed|available) under (the |an )?apache( LICENSE)?
none  gpl,general              (not|never|no longer) (LICENSED|released|distributed|available) under (the )?(gnu )?(gpl|general public LICENSE)
none  bsd                      (not|never|no longer) (LICENSED|released|distributed|available) under (the |a )?bsd( LICENSE)?
none  cc,commons               (not|never|no longer) (LICENSED|released|distributed|available) under (the |a )?CC
none  domain                   (not|never) (yet )?(been )?(placed )?in(to)? the public domain
none  gpl                      (in)?compatible with the (gnu )?gpl
none  gpl                      gpl (in)?compatible
"""

_TAGS = """
0bsd               spdx  SPDX 0bsd
agpl-3.0           spdx  SPDX agpl 3 0( only| or later)?
apache-2.0         spdx  SPDX apache 2 0
artistic-2.0       spdx  SPDX artistic 2 0
bsd-2-clause       spdx  SPDX bsd 2 clause
bsd-3-clause       spdx  SPDX bsd 3 clause
bsd-4-clause       spdx  SPDX bsd 4 clause
bsl-1.0            spdx  SPDX bsl 1 0
busl-1.1           spdx  SPDX busl 1 1
cc0-1.0            spdx  SPDX cc0 1 0
cddl               spdx  SPDX cddl 1 [01]
epl-1.0            spdx  SPDX epl 1 0
epl-2.0            spdx  SPDX epl 2 0
eupl               spdx  SPDX eupl 1 [012]
gpl-2.0            spdx  SPDX gpl 2 0( only)?
gpl-2.0-or-later   spdx  SPDX gpl 2 0 or later
gpl-3.0            spdx  SPDX gpl 3 0( only)?
gpl-3.0-or-later   spdx  SPDX gpl 3 0 or later
isc                spdx  SPDX isc
lgpl-2.1           spdx  SPDX lgpl 2 1( only| or later)?
lgpl-3.0           spdx  SPDX lgpl 3 0( only| or later)?
mit                spdx  SPDX mit
mit-0              spdx  SPDX mit 0
mpl-2.0            spdx  SPDX mpl 2 0
ofl-1.1            spdx  SPDX ofl 1 1
postgresql         spdx  SPDX postgresql
unlicense          spdx  SPDX unlicense
zlib               spdx  SPDX zlib
"""

_ADDRESSES = """
agpl-3.0           agpl             gnu org licenses agpl( 3 0)?
apache-2.0         apache           apache org licenses license 2 0
bsd-2-clause       opensource       opensource org licenses? bsd 2 clause
bsd-3-clause       opensource       opensource org licenses? bsd 3 clause
bsl-1.0            boost            boost org license 1 0
cc-by              creativecommons  creativecommons org licenses by
cc-by-nc           creativecommons  creativecommons org licenses by nc
cc-by-nc-nd        creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa        creativecommons  creativecommons org licenses by nc sa
cc-by-nd           creativecommons  creativecommons org licenses by nd
cc-by-sa           creativecommons  creativecommons org licenses by sa
cc0-1.0            creativecommons  creativecommons org publicdomain zero
epl-1.0            eclipse          eclipse org legal epl v10
epl-2.0            eclipse          eclipse org legal epl (2 0|v20)
gfdl               fdl              gnu org (licenses|copyleft) fdl
gpl                gpl              gnu org (licenses|copyleft) gpl
gpl-2.0            gpl              gnu org licenses (old licenses )?gpl 2 0
gpl-3.0            gpl              gnu org licenses gpl 3 0
isc                opensource       opensource org licenses? isc
lgpl-2.1           lgpl             gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0           lgpl             gnu org licenses lgpl( 3 0)?
mit                mit              (opensource org|choosealicense com) licenses? mit
mpl-2.0            mozilla          mozilla org (en us )?mpl 2 0
odbl-1.0           opendatacommons  opendatacommons org licenses odbl
odc-by-1.0         opendatacommons  opendatacommons org licenses by
ofl-1.1            ofl              scripts sil org ofl
public-domain      creativecommons  creativecommons org publicdomain mark
unlicense          unlicense        unlicense org
wtfpl              wtfpl            wtfpl net
"""

_NAMES = """
0bsd               bsd,0bsd      (zero clause bsd|bsd zero clause|0bsd)( LICENSE)?
afl                academic      academic free LICENSE
agpl               affero        (gnu )?affero (general public LICENSE|gpl)
agpl-3.0           affero        (gnu )?affero (general public LICENSE|gpl) (FSF )?VERSION3
agpl-3.0           agpl,agplv3   (gnu )?(agpl VERSION3|agplv3)
apache             apache        apache (software )?LICENSE
apache-1.1         apache        apache (software )?LICENSE VERSION1 1
apache-2.0         apache        apache (software )?LICENSE VERSION2( 0)?
apache-2.0         apache        apache VERSION2( 0)? (LICENSE|LICENSED|lizenz)
apache-2.0         apache        (under( the)?|LICENSE|licencia|lizenz) apache VERSION2( 0)?
apsl               apple         apple public source LICENSE
artistic           artistic      (perl|under the) artistic LICENSE
artistic-2.0       artistic      ((perl|under the) )?artistic LICENSE VERSION2( 0)?
beerware           beerware,beer (beerware|beer ware) LICENSE
blueoak-1.0.0      oak           blue oak model LICENSE
bsd                bsd           bsd (style |like )?(LICENSE|LICENSED|lizenz)
bsd-2-clause       bsd           (bsd (2|two) clause|(2|two) clause bsd)( LICENSE)?
bsd-2-clause       bsd,freebsd   (simplified bsd|freebsd) LICENSE
bsd-3-clause       bsd           (bsd (3|three) clause|(3|three) clause bsd)( LICENSE)?
bsd-3-clause       bsd           (new|modified|revised) bsd LICENSE
bsd-4-clause       bsd           (bsd (4|four) clause|(4|four) clause bsd|original bsd)( LICENSE)?
bsl-1.0            boost         boost software LICENSE
busl-1.1           business      business source LICENSE
cc-by              cc,commons    (cc by [1-4] [05]|creative commons attribution|under (a |the )?cc by)
cc-by              namensnennung CC namensnennung
cc-by              paternité     CC paternité
cc-by              atribución,reconocimiento  CC (atribución|reconocimiento)
cc-by-nc           cc,commons    (under (a |the )?)?CC BY NC
cc-by-nc           namensnennung CC namensnennung nicht ?kommerziell
cc-by-nc           commerciale   CC (attribution|paternité) pas d.utilisation commerciale
cc-by-nc           atribución,reconocimiento  CC (atribución|reconocimiento) no ?comercial
cc-by-nc-nd        cc,commons    (under (a |the )?)?CC BY (NC ND|ND NC)
cc-by-nc-sa        cc,commons    (under (a |the )?)?CC BY NC SA
cc-by-nd           cc,commons    (under (a |the )?)?CC BY ND
cc-by-nd           namensnennung CC namensnennung keine ?bearbeitung(en)?
cc-by-sa           cc,commons    (under (a |the )?)?CC BY SA
cc-by-sa           namensnennung CC namensnennung weitergabe unter gleichen bedingungen
cc-by-sa           partage       CC (attribution|paternité) partage dans les mêmes conditions
cc-by-sa           atribución,reconocimiento  CC (atribución|reconocimiento) compartir ?igual
cc0-1.0            cc0,zero      (cc0 1 0|CC zero|creative commons cc0)( universal)?
cddl               distribution  common development and distribution LICENSE
cdla-permissive    permissive    (community data LICENSE agreement|cdla) permissive
cdla-sharing       sharing       (community data LICENSE agreement|cdla) sharing
cecill             cecill        (cecill( [bc])? LICENSE|licence cecill)
cpal-1.0           attribution   common public attribution LICENSE
cpl-1.0            common        common public LICENSE
ecl                educational   educational community LICENSE
elastic            elastic       elastic LICENSE
epl                eclipse       eclipse public LICENSE
epl-1.0            eclipse       eclipse public LICENSE VERSION1( 0)?
epl-2.0            eclipse       eclipse public LICENSE VERSION2( 0)?
etalab             ouverte       licence ouverte (etalab|VERSION[12] 0)
eupl               european      european union public LICENSE
fal                art           (free art LICENSE|licence art libre)
gfdl               documentation,fdl  gnu (free documentation LICENSE|fdl)
gfdl               gnu           gnu lizenz für freie dokumentation
gpl                general       (gnu )?general public LICENSE
gpl                gpl           (gnu gpl|gpl (LICENSE|LICENSED|lizenz))
gpl                publique      licence publique générale( gnu)?
gpl                pública       licencia pública general( de)?( gnu)?
gpl-1.0            general       (gnu )?general public LICENSE (FSF )?VERSION1
gpl-2.0            general       (gnu )?general public LICENSE (gpl )?(FSF )?VERSION2
gpl-2.0            gpl,gplv2     (gnu )?(gpl VERSION2|gplv2)
gpl-2.0-or-later   general       (gnu )?general public LICENSE (FSF )?VERSION2( 0)? (of the LICENSE )?LATER
gpl-2.0-or-later   gpl,gplv2     (gnu )?(gpl VERSION2|gplv2)( 0)? LATER
gpl-3.0            general       (gnu )?general public LICENSE (gpl )?(FSF )?VERSION3
gpl-3.0            gpl,gplv3     (gnu )?(gpl VERSION3|gplv3)
gpl-3.0-or-later   general       (gnu )?general public LICENSE (FSF )?VERSION3( 0)? (of the LICENSE )?LATER
gpl-3.0-or-later   gpl,gplv3     (gnu )?(gpl VERSION3|gplv3)( 0)? LATER
hippocratic        hippocratic   hippocratic LICENSE
ipl-1.0            ibm           ibm public LICENSE
isc                isc           isc (LICENSE|LICENSED)
lgpl               lesser,library  (gnu )?(lesser|library) (general public LICENSE|gpl)
lgpl-2.0           library       (gnu )?library general public LICENSE (FSF )?VERSION2
lgpl-2.1           lesser        (gnu )?lesser general public LICENSE (FSF )?VERSION2 1
lgpl-2.1           lgpl,lgplv2   (gnu )?(lgpl VERSION2|lgplv2) 1
lgpl-3.0           lesser        (gnu )?lesser general public LICENSE (FSF )?VERSION3
lgpl-3.0           lgpl,lgplv3   (gnu )?(lgpl VERSION3|lgplv3)
lppl               latex         latex project public LICENSE
mit                mit           mit (style )?(LICENSE|LICENSED)
mit                expat,x11     (expat|x11) LICENSE
mit                mit           (unter der mit lizenz|sous licence mit|bajo (la )?licencia mit)
mit-0              mit           mit no attribution( LICENSE)?
mpl                mozilla       mozilla public LICENSE
mpl-1.1            mozilla,mpl   (mozilla public LICENSE|mpl) VERSION1 1
mpl-2.0            mozilla,mpl   (mozilla public LICENSE|mpl) VERSION2( 0)?
ms-pl              microsoft     microsoft public LICENSE
ms-rl              microsoft     microsoft reciprocal LICENSE
mulanpsl           mulan         mulan (permissive software LICENSE|psl)
ncsa               ncsa          ncsa open source LICENSE
odbl-1.0           database      open database LICENSE
odc-by-1.0         commons       open data commons attribution LICENSE
ofl-1.1            font          (sil )?open font LICENSE
ogl                government    open government LICENSE
openssl            openssl       openssl LICENSE
opl                publication   open publication LICENSE
osl                software      open software LICENSE VERSION[123]
pddl-1.0           dedication    public domain dedication and LICENSE
php                php           php LICENSE
polyform           polyform      polyform (noncommercial|shield|strict|perimeter|small business) LICENSE
postgresql         postgresql    postgresql LICENSE
psf                python        python software foundation LICENSE
qpl-1.0            q             q public LICENSE
ruby               ruby          ruby (s )?LICENSE
sleepycat          sleepycat     sleepycat (public )?LICENSE
sspl-1.0           server        server side public LICENSE
unicode            unicode       unicode (inc )?LICENSE( agreement)?
unlicense          unlicense     (under the unlicense|unlicense LICENSE)
upl-1.0            permissive    universal permissive LICENSE
vim                vim           vim LICENSE
w3c                w3c           w3c (software (notice )?(and )?)?(document )?LICENSE
zlib               zlib          zlib (libpng )?LICENSE
zpl                zope          zope public LICENSE
"""

_WORDINGS = """
agpl-3.0           remotely         all users interacting with it remotely through a computer network
apache-2.0         compliance       you may not use this file except in compliance with the LICENSE
apache-2.0         asf              LICENSED to the apache software foundation asf under one or more
artistic           perl             under the same terms as (the )?perl( 5)?( programming language system)? itself
beerware           beer             you can buy me a beer in return
bsd                redistribution   redistribution and use in source and binary forms
bsd                redistributions  redistributions of source code must retain the above copyright notice
bsd-3-clause       endorse          be used to endorse or promote products derived from this software
bsd-4-clause       advertising      all advertising materials mentioning features or use of this software
bsl-1.0            hereby           permission is hereby granted free of charge to any person or organization obtaining
cc0-1.0            waived           has waived all copyright and related or neighbou?ring rights
gfdl               invariant        with no invariant sections no front cover texts
gpl                redistribute     this program is free software you can redistribute it and or modify it
isc                hereby           permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
lgpl               redistribute     this library is free software you can redistribute it and or modify it
mit                hereby           permission is hereby granted free of charge to any person
mit                portions         shall be included in all copies or substantial portions of the software
mpl-2.0            mpl              if a copy of the mpl was not distributed with this file
no-ai-training     train,training   (may|must|shall) not be used (to train|for training)( of)?( any)? (ai|artificial intelligence|machine learning)
no-ai-training     mining           text and data mining (is|are) (expressly )?(prohibited|reserved|not permitted)
non-commercial     commercial,noncommercial  for (personal (and |or )?)?non ?commercial (use|purposes) only
non-commercial     commercial       commercial use (is )?(strictly )?(prohibited|forbidden|not permitted)
non-commercial     kommerzielle     nur für (die )?nicht kommerzielle (nutzung|zwecke)
proprietary        reserved         all rights reserved
proprietary        vorbehalten      alle rechte vorbehalten
proprietary        réservés         tous droits réservés
proprietary        reservados       todos los derechos reservados
proprietary        reservados       todos os direitos reservados
proprietary        riservati        tutti i diritti (sono )?riservati
proprietary        voorbehouden     alle rechten voorbehouden
proprietary        confidential     (proprietary and confidential|confidential and proprietary)
proprietary        reproduced       no part of this (publication|book|work|document|website) may be reproduced
proprietary        prohibited       unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} is (strictly )?prohibited
proprietary        redistributed    may not be published broadcast rewritten or redistributed
proprietary        agreement        end user LICENSE agreement
public-domain      domain           (released|dedicated|placed) (in|into|to) the public domain
public-domain      domain           this (work|file|code|text|image) is in the public domain
public-domain      gemeinfrei       (dieses werk|dieser text|diese datei) ist gemeinfrei
public-domain      domaine          (est|placée?) dans le domaine public
public-domain      dominio          (es de|está en el) dominio público
unlicense          unencumbered     this is free and unencumbered software released into the public domain
wtfpl              fuck             do what the fuck you want to public LICENSE
zlib               misrepresented   the origin of this software must not be misrepresented
"""

_MENTIONS = """
agpl               agpl       agpl
apache             apache     (LICENSED|released) under (the )?apache
bsd                bsd        (LICENSED|released) under (the |a )?bsd
cc                 commons    creative commons
cc                 reserved   some rights reserved
cc0-1.0            cc0        cc0
cddl               cddl       cddl
copyleft           copyleft   copyleft
eupl               eupl       eupl
gfdl               gfdl       gfdl
gpl                gpl        gpl
lgpl               lgpl       lgpl
mit                mit        ((LICENSED|released) under (the )?|license )mit
odbl-1.0           odbl       odbl
proprietary        eula       eula
sspl-1.0           sspl       sspl
wtfpl              wtfpl      wtfpl
"""


def _parse_rules(table: str, priority: Priority) -> list[Rule]:
    for shorthand, expansion in _SHORTHANDS.items():
        table = table.replace(shorthand, expansion)
    rows = (line.split(None, 2) for line in table.strip().splitlines())
    return [
        Rule(label, tuple(keywords.split(",")), regex, priority)
        for label, keywords, regex in rows
    ]


RULES = (
    *_parse_rules(_DENIALS, Priority.DENIAL),
    *_parse_rules(_TAGS, Priority.TAG),
    *_parse_rules(_ADDRESSES, Priority.ADDRESS),
    *_parse_rules(_NAMES, Priority.NAME),
    *_parse_rules(_WORDINGS, Priority.WORDING),
    *_parse_rules(_MENTIONS, Priority.MENTION),
)
