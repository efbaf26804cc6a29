"""Detection rules for licences and other rights statements, in priority order.

Each line contains a label, a keyword and a regular expression. Patterns match whole words in
normalised text: lowercased, with ASCII punctuation and whitespace collapsed to single spaces, so
``2.0`` becomes ``2 0``. The keyword is a prefilter: a rule only runs on texts that contain it, so
every match must include it. Use ``a/b`` for alternative keywords.
"""

# Machine-readable SPDX tags.
TAG_RULES = r"""
agpl-3.0        spdx  spdx license identifier agpl 3 0( only| or later)?
apache-2.0      spdx  spdx license identifier apache 2 0
artistic-2.0    spdx  spdx license identifier artistic 2 0
bsd-0-clause    spdx  spdx license identifier 0bsd
bsd-2-clause    spdx  spdx license identifier bsd 2 clause
bsd-3-clause    spdx  spdx license identifier bsd 3 clause
bsd-4-clause    spdx  spdx license identifier bsd 4 clause
bsl-1.0         spdx  spdx license identifier bsl 1 0
busl-1.1        spdx  spdx license identifier busl 1 1
cc-by           spdx  spdx license identifier cc by [1-4] [05]
cc-by-sa        spdx  spdx license identifier cc by sa [1-4] [05]
cc0             spdx  spdx license identifier cc0 1 0
cddl            spdx  spdx license identifier cddl 1 [01]
epl-1.0         spdx  spdx license identifier epl 1 0
epl-2.0         spdx  spdx license identifier epl 2 0
eupl            spdx  spdx license identifier eupl 1 [012]
gfdl            spdx  spdx license identifier gfdl 1 [123]
gpl-2.0         spdx  spdx license identifier gpl 2 0( only| or later)?
gpl-3.0         spdx  spdx license identifier gpl 3 0( only| or later)?
isc             spdx  spdx license identifier isc
lgpl-2.1        spdx  spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0        spdx  spdx license identifier lgpl 3 0( only| or later)?
mit             spdx  spdx license identifier mit
mit-0           spdx  spdx license identifier mit 0
mpl-2.0         spdx  spdx license identifier mpl 2 0
ofl             spdx  spdx license identifier ofl 1 [01]
unlicense       spdx  spdx license identifier unlicense
zlib            spdx  spdx license identifier zlib
"""

# Phrases from the body of a licence.
LICENSE_TEXT_RULES = r"""
agpl-3.0        remotely        offer all users interacting with it remotely through a computer
agpl-3.0        cooperation     cooperation with the community in the case of network server
apache-1.1      apache          includes software developed by the apache software foundation
apache-2.0      asf             licensed to the apache software foundation asf under one or more
apache-2.0      apache          how to apply the apache license to your work
artistic        semblance       maintains some semblance of artistic control
beerware        beer            you can buy (me|us) a beer in return
bsd             redistribution  redistribution and use in source and binary forms
bsd             redistributions redistributions in binary form must reproduce the above copyright
bsd-3-clause    endorse         neither the names? of( \S+){1,20} may be used to endorse or promote
bsd-4-clause    advertising     all advertising materials mentioning features or use of this
bsl-1.0         executable      solely in the form of machine executable object code
busl-1.1        anniversary     change date or the fourth anniversary of the first publicly
cc0             waived          has waived all copyright and related or neighbou?ring rights
cc0             affirmer        affirmer hereby overtly fully permanently irrevocably
epl             eclipse         program is provided under the terms of this eclipse public license
fsf-permissive  royalty         permitted in any medium without royalty provided the copyright
gfdl            invariant       with no invariant sections (with )?no front cover texts
gpl-2.0         freedom         licenses for most software are designed to take away your freedom
gpl-3.0         copyleft        gnu general public license is a free copyleft license for software
hpnd            publicity       not be used in advertising or publicity pertaining to distribution
isc             fee             distribute this software for any purpose with or without fee
json            evil            software shall be used for good not evil
lgpl-2.1        designated      applies to some specially designated software packages
lgpl-3.0        incorporates    lesser general public license incorporates the terms and conditions
mit             hereby          permission is hereby granted free of charge to any person obtaining
mit             substantial     included in all copies or substantial portions of the software
mpl-1.1         initial         the initial developer of the original code is
mpl-2.0         mpl             if a copy of the mpl was not distributed with this file
ofl             font            neither the font software nor any of its individual components
openssl         openssl         developed by the openssl project for use in the openssl toolkit
postgresql      fee             without fee and without a written agreement is hereby granted
psf-2.0         psf             agreement is between the python software foundation psf
sqlite-blessing blessing        in place of a legal notice here is a blessing
unlicense       unencumbered    free and unencumbered software released into the public domain
zlib            misrepresented  origin of this software must not be misrepresented
zlib            plainly         altered source versions must be plainly marked as such
"""

# Licence URLs.
URL_RULES = r"""
agpl-3.0        gnu              gnu org licenses agpl( 3 0)?
apache-2.0      apache           apache org licenses license 2 0
bsd-2-clause    opensource       opensource org licenses? bsd 2 clause
bsd-3-clause    opensource       opensource org licenses? bsd 3 clause
bsl-1.0         boost            boost org license 1 0 txt
cc-by           creativecommons  creativecommons org licenses by
cc-by-nc        creativecommons  creativecommons org licenses by nc
cc-by-nc-nd     creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa     creativecommons  creativecommons org licenses by nc sa
cc-by-nd        creativecommons  creativecommons org licenses by nd
cc-by-sa        creativecommons  creativecommons org licenses by sa
cc0             creativecommons  creativecommons org publicdomain zero
cecill          cecill           cecill info( licences)?
epl-1.0         eclipse          eclipse org legal epl v10
epl-2.0         eclipse          eclipse org legal epl (2 0|v20)
gfdl            gnu              gnu org (licenses|copyleft) fdl
gpl-2.0         gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3.0         gnu              gnu org licenses gpl 3 0
lgpl-2.1        gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0        gnu              gnu org licenses lgpl 3 0
lppl            lppl             latex project org lppl
mit             opensource       opensource org licenses? mit( license)?
mpl-2.0         mozilla          mozilla org (en us )?mpl 2 0
odbl            opendatacommons  opendatacommons org licenses odbl
odc-by          opendatacommons  opendatacommons org licenses by
ofl             sil              scripts sil org ofl
ogl-uk          nationalarchives nationalarchives gov uk doc open government licence
pddl            opendatacommons  opendatacommons org licenses pddl
public-domain   creativecommons  creativecommons org publicdomain mark
unlicense       unlicense        unlicense org
"""

# Licence names with a version or conditions.
VERSIONED_NAME_RULES = r"""
afl-3.0         academic     academic free licen[sc]e (afl )?(version |v ?)?3 0
agpl-3.0        affero       (gnu )?affero (general public licen[sc]e|gpl) (version |v ?)?3( 0)?
agpl-3.0        affero       (gnu )?affero general public license as published( \S+){1,8} version 3
agpl-3.0        agpl/agplv3  agplv3|agpl (version |v ?)?3( 0)?
apache-1.1      apache       apache (software )?licen[sc]e (version |v ?)?1 1
apache-2.0      apache       apache (software )?licen[sc]e (version |v ?)?2( 0)?
apache-2.0      apache       apache v?2( 0)? licen[sc]ed?
apsl-2.0        apple        apple public source licen[sc]e (version |v ?)?2 0
artistic-1.0    artistic     artistic licen[sc]e (version |v ?)?1 0
artistic-2.0    artistic     artistic licen[sc]e (version |v ?)?2 0
bsd-0-clause    bsd          (zero clause bsd|bsd zero clause)( licen[sc]e)?
bsd-2-clause    bsd          ((2|two) clause bsd|bsd (2|two) clause|simplified bsd)( licen[sc]e)?
bsd-3-clause    bsd          ((3|three) clause bsd|bsd (3|three) clause)( licen[sc]e)?
bsd-3-clause    bsd          (new|modified|revised) bsd licen[sc]e
bsd-4-clause    bsd          ((4|four) clause bsd|bsd (4|four) clause)( licen[sc]e)?
cc-by           cc           cc by [1-4] [05]
cc-by           commons      creative commons attribution (licen[sc]e )?[1-4] [05]
cc-by-nc        cc           cc by nc( [1-4] [05])?
cc-by-nc        attribution  (creative commons )?attribution non ?commercial
cc-by-nc-nd     cc           cc by nc nd( [1-4] [05])?
cc-by-nc-nd     attribution  (creative commons )?attribution non ?commercial no ?deriv(s|atives?)
cc-by-nc-sa     cc           cc by nc sa( [1-4] [05])?
cc-by-nc-sa     attribution  (creative commons )?attribution non ?commercial share ?alike
cc-by-nd        cc           cc by nd( [1-4] [05])?
cc-by-nd        attribution  (creative commons )?attribution no ?deriv(s|atives?)
cc-by-sa        cc           cc by sa( [1-4] [05])?
cc-by-sa        attribution  (creative commons )?attribution share ?alike
cc-by-nc        namensnennung  (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd        namensnennung  (creative commons )?namensnennung keine ?bearbeitung(en)?
cc-by-sa        namensnennung  (creative commons )?namensnennung weitergabe unter gleichen
cc-by-nc        attribution  (creative commons )?attribution pas d( |’)utilisation commerciale
cc-by-nd        attribution  (creative commons )?attribution pas de modification
cc-by-sa        attribution  (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc        atribución   (creative commons )?atribución no ?comercial
cc-by-nd        atribución   (creative commons )?atribución sin ?derivadas
cc-by-sa        atribución   (creative commons )?atribución compartir ?igual
cc0             cc0          cc0 1 0( universal)?
cecill-b        cecill       cecill b
cecill-c        cecill       cecill c
ecl-2.0         educational  educational community licen[sc]e (version |v ?)?2 0
elastic-2.0     elastic      elastic licen[sc]e (version |v ?)?2( 0)?
epl-1.0         eclipse      eclipse public licen[sc]e (version |v ?)?1 0
epl-2.0         eclipse      eclipse public licen[sc]e (version |v ?)?2 0
gpl-1.0         gnu          gnu general public licen[sc]e (version |v ?)1
gpl-2.0         gnu          gnu general public licen[sc]e (gpl )?(version |v ?)?2( 0)?
gpl-2.0         gnu          gnu general public licen[sc]e as published( \S+){1,8} version 2
gpl-2.0         gpl/gplv2    (gnu )?(gplv2|gpl (version |v ?)?2( 0)?)
gpl-3.0         gnu          gnu general public licen[sc]e (gpl )?(version |v ?)?3( 0)?
gpl-3.0         gnu          gnu general public licen[sc]e as published( \S+){1,8} version 3
gpl-3.0         gpl/gplv3    (gnu )?(gplv3|gpl (version |v ?)?3( 0)?)
lgpl-2.0        library      (gnu )?library general public licen[sc]e (version |v ?)?2( 0)?
lgpl-2.1        lesser       (gnu )?lesser general public licen[sc]e (version |v ?)?2 1
lgpl-2.1        lesser       (gnu )?lesser general public license as( \S+){1,9} version 2 1
lgpl-2.1        lgpl/lgplv2  (gnu )?(lgplv2|lgpl (version |v ?)?2) 1
lgpl-3.0        lesser       (gnu )?lesser general public licen[sc]e (version |v ?)?3( 0)?
lgpl-3.0        lesser       (gnu )?lesser general public license as( \S+){1,9} version 3
lgpl-3.0        lgpl/lgplv3  (gnu )?(lgplv3|lgpl (version |v ?)?3( 0)?)
mit-0           mit          mit no attribution( licen[sc]e)?
mpl-1.1         mozilla      mozilla public licen[sc]e (version |v ?)?1 1
mpl-2.0         mozilla      mozilla public licen[sc]e (version |v ?)?2 0
mpl-2.0         mpl          mpl (v ?)?2 0
ogl-canada      canada       open government licen[sc]e canada
ogl-uk          government   open government licen[sc]e (version |v ?)[123] 0
osl-3.0         software     open software licen[sc]e (osl )?(version |v ?)?3 0
php-3.01        php          php licen[sc]e (version |v ?)?3 01|version 3 01 of the php license
zpl             zope         zope public licen[sc]e (zpl )?(version |v ?)?2 [01]
"""

# Unversioned licence names. The first four are the families counted in every report.
NAME_RULES = r"""
gpl             gnu          gnu general public license
apache          apache       apache license
cc-by           cc           cc by
mit             mit          mit license
afl             academic     academic free licen[sc]e
agpl            affero       (gnu )?affero (general public licen[sc]e|gpl)
apache          apache       apache (licence|software licen[sc]e|licen[sc]ed)
artistic        perl         perl artistic licen[sc]e|under the same terms as perl itself
beerware        beer/beerware  beer ?ware licen[sc]e
blueoak         oak          blue oak model licen[sc]e
bsd             bsd          bsd (style )?licen[sc]ed?
bsl-1.0         boost        boost software licen[sc]e
busl-1.1        business     business source licen[sc]e
cc-by           commons      creative commons (attribution|namensnennung|atribución|paternité)
cc0             commons      creative commons (zero|cc0)
cddl            development  common development and distribution licen[sc]e
cdla            community    community data licen[sc]e agreement
cecill          cecill       cecill (free software )?licen[sc]e|licence cecill
commons-clause  commons      commons clause licen[sc]e condition
cpl             common       common public licen[sc]e
dl-de           datenlizenz  datenlizenz deutschland
edl             eclipse      eclipse distribution licen[sc]e
epl             eclipse      eclipse public licen[sc]e
etalab          ouverte      licence ouverte( etalab| open licen[sc]e)?
eupl            european     european union public licen[sc]e
eupl            eupl         licen[sc]ed under the eupl
free-art        art          free art licen[sc]e|licence art libre
freetype        freetype     freetype (project )?licen[sc]e
gfdl            gnu          gnu (free documentation licen[sc]e|fdl)
gpl             gnu          gnu (general public licence|public licen[sc]e|gpl)
gpl             gpl          gpl licen[sc]ed?
gpl             gnu          licence publique générale gnu|licencia pública general (de )?gnu
ipl             ibm          ibm public licen[sc]e
isc             isc          isc licen[sc]ed?
lgpl            lesser/library  (gnu )?(lesser|library) general public licen[sc]e
lgpl            lgpl         gnu lgpl|lgpl licen[sc]ed?
lppl            latex        latex project public licen[sc]e
mit             mit          mit (licence|licen[sc]ed|(style|x11) licen[sc]e)
mit             expat/x11    (expat|x11) licen[sc]e
mpl             mozilla      mozilla public licen[sc]e
ms-pl           microsoft    microsoft public licen[sc]e
ms-rl           microsoft    microsoft reciprocal licen[sc]e
mulan           mulan        mulan (psl|permissive software licen[sc]e)
ncsa            ncsa         ncsa open source licen[sc]e
odbl            database     open database licen[sc]e
odc-by          commons      open data commons attribution licen[sc]e
ofl             font         (sil )?open font licen[sc]e
openldap        openldap     openldap public licen[sc]e
openrail        openrail/rail  open ?rail (m )?licen[sc]e
opl             publication  open publication licen[sc]e
pddl            dedication   public domain dedication and licen[sc]e
polyform        polyform     polyform (noncommercial|shield|strict|small business) licen[sc]e
postgresql      postgresql   postgresql licen[sc]e
psf-2.0         python       python software foundation licen[sc]e
sleepycat       sleepycat    sleepycat (public )?licen[sc]e
sspl            server       server side public licen[sc]e
unicode         unicode      unicode (inc )?licen[sc]e (agreement|v3)
unlicense       unlicense    the unlicense
upl             permissive   universal permissive licen[sc]e
w3c             w3c          w3c (software (and document )?|document )(notice and )?licen[sc]e
wtfpl           wtfpl        wtfpl
zlib            zlib         zlib (libpng )?licen[sc]e
"""

# Statements that grant or reserve rights without naming a licence.
RIGHTS_STATEMENT_RULES = r"""
rights-reserved reserved     all rights (are )?reserved
rights-reserved vorbehalten  alle rechte (sind |bleiben )?vorbehalten
rights-reserved droits       tous (les )?droits (sont )?(réservés|reserves)
rights-reserved derechos     todos los derechos reservados|reservados todos los derechos
rights-reserved diritti      tutti i diritti (sono )?riservati
rights-reserved direitos     todos os direitos reservados
rights-reserved voorbehouden alle rechten voorbehouden
rights-reserved wszelkie     wszelkie prawa zastrzeżone
rights-reserved защищены     (Все|все) права защищены
no-reproduction reproduced   no part of this( \S+){1,4} may be reproduced
no-reproduction rewritten    may not be published broadcast rewritten or redistributed
no-reproduction prohibited   unauthori[sz]ed (copying|reproduction|use)( \S+){0,10} prohibited
no-reproduction nachdruck    nachdruck( \S+){0,3} (verboten|nur mit( \S+)? genehmigung)
no-reproduction interdite    reproduction( \S+){0,6} interdite
no-reproduction prohibida    prohibida (su|la) reproducción
no-training     train        (may|must|shall) not be used to train( \S+){0,4} (ai|models?|systems?)
no-training     mining       (rights|those) for text and data mining
non-commercial  commercial   for (personal (and )?)?non commercial (use|purposes) only
proprietary     proprietary  proprietary and confidential|confidential and proprietary
proprietary     agreement    end user licen[sc]e agreement
public-domain   domain       (released|placed|dedicated) (in|into|to) the public domain
public-domain   domain       this (work|file|code|software|text|book) is in the public domain
public-domain   gemeinfrei   (werk|text) ist gemeinfrei
"""
