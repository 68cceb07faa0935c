"""Signatures of license texts, notices and names, as lower-case words with one space between them.

Each line holds a label, a keyword that every wording contains, and the wording. Wordings are regular
expressions; only optional parts, alternatives and letter sets are used. Earlier lines have priority
over later ones where both match the same words.
"""

from __future__ import annotations

#: Sentences of the license texts themselves.
TEXTS = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | substantial portions of the software | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | furnished to do so | to permit persons to whom the software is furnished to do so the software is provided as is
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | hereby granted | permission to use copy modify and(or)?( or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd | hereby granted | permission to use copy modify and(or)?( or)? distribute this software for any purpose with or without fee is hereby granted the software
hpnd | hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause | freebsd project | should not be interpreted as representing official policies either expressed or implied of the freebsd project
bsd-3-clause | endorse or promote | nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-3-clause | endorse or promote | the name of the author may not be used to endorse or promote products derived from this software
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledg(e)?ment
bsd-3-clause-clear | patent rights are granted | no express or implied licenses to any party s patent rights are granted by this license
apache-2 | except in compliance | you may not use (this|these) file(s)? except in compliance with the license
apache-2 | apache org licenses | (http|https) www apache org licenses license 2 0
apache-2 | grant of copyright license | grant of copyright license subject to the terms and conditions of this license each contributor hereby grants
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl-1-or-later | either version 1 | gnu general public license as published by the free software foundation either version 1
gpl-2-or-later | either version 2 | gnu general public license as published by the free software foundation either version 2( of the license)?( or at your option any later version)?
gpl-3-or-later | either version 3 | gnu general public license as published by the free software foundation either version 3( of the license)?( or at your option any later version)?
gpl-2 | version 2 | gnu general public license version 2( only)? as published by the free software foundation
gpl-3 | version 3 | gnu general public license version 3( only)? as published by the free software foundation
gpl | gnu general public | you should have received a copy of the gnu general public license along with this program
lgpl-2-or-later | either version 2 | gnu library general public license as published by the free software foundation either version 2( of the license)?
lgpl-2.1-or-later | either version 2 1 | gnu lesser general public license as published by the free software foundation either version 2 1( of the license)?
lgpl-3-or-later | either version 3 | gnu lesser general public license as published by the free software foundation either version 3( of the license)?
lgpl | lesser general public | you should have received a copy of the gnu lesser general public license along with this (library|program)
agpl-3-or-later | either version 3 | gnu affero general public license as published by the free software foundation either version 3( of the license)?
agpl-3 | affero general public | you should have received a copy of the gnu affero general public license along with this program
gfdl | free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-1.1 | mozilla public | the contents of this file are subject to the mozilla public license version 1 1
mpl-2 | mozilla public | this source code form is subject to the terms of the mozilla public license v(ersion)? 2 0
epl-1 | eclipse public | made available under the terms of the eclipse public license v1 0
epl-2 | eclipse public | made available under the terms of the eclipse public license (v )?2 0
cddl-1 | common development | subject to the terms of the common development and distribution license
cpl-1 | common public | made available under the terms of the common public license v1 0
boost-1 | accompanying documentation | obtaining a copy of the software and accompanying documentation covered by this license
boost-1 | boost software | distributed under the boost software license version 1 0
zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | origin of this software | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | what the fuck | do what the fuck you want to
ofl-1.1 | open font | this font software is licensed under the sil open font license version 1 1
artistic-1 | artistic | the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
artistic-2 | artistic | this program is free software you can redistribute it and or modify it under the terms of the artistic license 2 0
perl | as perl itself | redistribute it and or modify it under the same terms as perl itself
python-2 | python software foundation | this license agreement is between the python software foundation
postgresql | postgresql | postgresql database management system formerly known as postgres
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ncsa | university of illinois | neither the names of the university of illinois nor the names of its contributors
json | shall be used for good | the software shall be used for good not evil
beerware | buy me a beer | if we meet some day and you think this stuff is worth it you can buy me a beer
cc0-1 | cc0 | the person who associated a work with this deed has dedicated the work to the public domain by waiving cc0
cc0-1 | copyright and related | to the extent possible under law the author(s)? (has|have) (waived|dedicated) all copyright and related (or|and) neighboring rights
sleepycat | accompanying software | must include instructions on how to obtain complete source code for the db software and any accompanying software
eupl-1.2 | european union public | licensed under the eupl version 1 2 or as soon they will be approved by the european commission european union public licence
"""

#: Sentences that put a work under a license.
NOTICES = """
mit | mit licen | (is |are )?(licensed|released|distributed|available|published) under (the )?(terms of the )?mit licen[cs]e
mit | mit licen | (subject to|governed by|covered by) the (terms of the )?mit licen[cs]e
mit | mit | spdx license identifier mit
mit | mit | licen[cs]e mit
mit | opensource org | (http|https) opensource org licenses mit( license)?
x11 | x11 | (licensed|released|distributed) under the (mit )?x11 licen[cs]e
isc | isc | (licensed|released|distributed|available) under the isc licen[cs]e
isc | isc | spdx license identifier isc
isc | isc | licen[cs]e isc
0bsd | 0bsd | spdx license identifier 0bsd
bsd | bsd | (licensed|released|distributed|available) under (the |a )?(terms of the )?bsd( style)? licen[cs]e
bsd | bsd style | use of this source code is governed by a bsd style licen[cs]e
bsd-2-clause | bsd 2 clause | spdx license identifier bsd 2 clause
bsd-2-clause | bsd | (licensed|released|distributed) under the (simplified bsd|bsd 2 clause|2 clause bsd) licen[cs]e
bsd-3-clause | bsd 3 clause | spdx license identifier bsd 3 clause
bsd-3-clause | bsd | (licensed|released|distributed) under the (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[cs]e
bsd-4-clause | bsd 4 clause | spdx license identifier bsd 4 clause
bsd-4-clause | bsd | (licensed|released|distributed) under the (original bsd|bsd 4 clause|4 clause bsd) licen[cs]e
apache-2 | apache | (is |are )?(licensed|released|distributed|available|published) under (the )?(terms of the )?apache (software )?licen[cs]e (version |v )?(2|v2)( 0)?
apache-2 | apache | (subject to|governed by|covered by) the apache licen[cs]e (version )?(2|v2)( 0)?
apache-2 | apache 2 | spdx license identifier apache 2 0
apache-2 | apache 2 | licen[cs]e apache 2( 0)?
apache-1.1 | apache 1 | spdx license identifier apache 1 1
apache-1.1 | apache | (licensed|released|distributed) under the apache (software )?licen[cs]e (version )?1 1
gpl-1 | gpl 1 | spdx license identifier gpl 1 0( only)?
gpl-2 | gpl 2 | spdx license identifier gpl 2 0( only)?
gpl-2-or-later | gpl 2 0 or later | spdx license identifier gpl 2 0 or later
gpl-2 | gpl | (licensed|released|distributed|available) under (the )?(terms of the )?(gnu )?gpl ?(version |v )?(2|v2)( 0)?
gpl-2 | general public | (licensed|released|distributed) under (the )?(terms of the )?gnu general public licen[cs]e (version )?(2|v2)( 0)?
gpl-3 | gpl 3 | spdx license identifier gpl 3 0( only)?
gpl-3-or-later | gpl 3 0 or later | spdx license identifier gpl 3 0 or later
gpl-3 | gpl | (licensed|released|distributed|available) under (the )?(terms of the )?(gnu )?gpl ?(version |v )?(3|v3)( 0)?
gpl-3 | general public | (licensed|released|distributed) under (the )?(terms of the )?gnu general public licen[cs]e (version )?(3|v3)( 0)?
gpl | general public | (licensed|released|distributed) under (the )?(terms of the )?gnu general public licen[cs]e
gpl | gpl | (licensed|released|distributed|available) under (the )?(terms of the )?(gnu )?gpl
gpl-2-classpath | classpath exception | spdx license identifier gpl 2 0( only)? with classpath exception 2 0
lgpl-2 | lgpl 2 0 | spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1 | lgpl 2 1 | spdx license identifier lgpl 2 1( only)?
lgpl-2.1-or-later | lgpl 2 1 or later | spdx license identifier lgpl 2 1 or later
lgpl-2.1 | lesser general public | (licensed|released|distributed) under (the )?(terms of the )?gnu lesser general public licen[cs]e (version )?(2|v2) 1
lgpl-3 | lgpl 3 | spdx license identifier lgpl 3 0( only| or later)?
lgpl-3 | lesser general public | (licensed|released|distributed) under (the )?(terms of the )?gnu lesser general public licen[cs]e (version )?(3|v3)( 0)?
lgpl | lgpl | (licensed|released|distributed|available) under (the )?(terms of the )?(gnu )?lgpl
agpl-3 | agpl 3 | spdx license identifier agpl 3 0( only| or later)?
agpl-3 | affero general public | (licensed|released|distributed) under (the )?(terms of the )?gnu affero general public licen[cs]e( (version )?(3|v3)( 0)?)?
agpl-3 | agpl | (licensed|released|distributed|available) under (the )?(terms of the )?(gnu )?agpl( ?v?3)?( 0)?
gfdl | free documentation | (licensed|released|distributed|available) under the gnu free documentation licen[cs]e( 1 [123])?
gfdl | gfdl | (licensed|released|distributed|available) under the gfdl
mpl-2 | mpl 2 | spdx license identifier mpl 2 0
mpl-2 | mozilla public | (licensed|released|distributed) under (the )?(terms of the )?mozilla public licen[cs]e (version |v )?(2|v2)( 0)?
mpl-1.1 | mpl 1 1 | spdx license identifier mpl 1 1
mpl-1.1 | mozilla public | (licensed|released|distributed) under (the )?(terms of the )?mozilla public licen[cs]e (version |v )?1 1
epl-1 | epl 1 | spdx license identifier epl 1 0
epl-2 | epl 2 | spdx license identifier epl 2 0
epl-1 | eclipse public | (licensed|released|distributed) under the eclipse public licen[cs]e (version |v )?1( 0)?
epl-2 | eclipse public | (licensed|released|distributed) under the eclipse public licen[cs]e (version |v )?2( 0)?
eupl-1.1 | eupl 1 1 | spdx license identifier eupl 1 1
eupl-1.2 | eupl 1 2 | spdx license identifier eupl 1 2
eupl-1.2 | eupl | licensed under the eupl( (version )?1 2)?
cddl-1 | cddl 1 0 | spdx license identifier cddl 1 0
cddl-1.1 | cddl 1 1 | spdx license identifier cddl 1 1
cddl-1 | cddl | (licensed|released|distributed) under the cddl( licen[cs]e)?
cpl-1 | cpl 1 | spdx license identifier cpl 1 0
ms-pl | ms pl | spdx license identifier ms pl
ms-pl | microsoft public | (licensed|released|distributed) under the microsoft public licen[cs]e
ms-rl | ms rl | spdx license identifier ms rl
ms-rl | microsoft reciprocal | (licensed|released|distributed) under the microsoft reciprocal licen[cs]e
boost-1 | bsl 1 0 | spdx license identifier bsl 1 0
busl-1.1 | busl | spdx license identifier busl 1 1
busl-1.1 | business source | (licensed|released|distributed) under the business source licen[cs]e( 1 1)?
sspl-1 | sspl | spdx license identifier sspl 1 0
sspl-1 | server side public | (licensed|released|distributed) under the server side public licen[cs]e
elastic-2 | elastic | (licensed|released|distributed) under the elastic licen[cs]e( 2 0)?
zlib | zlib | spdx license identifier zlib
zlib | zlib | (licensed|released|distributed|available) under the zlib( libpng)? licen[cs]e
unlicense | unlicense | spdx license identifier unlicense
unlicense | unlicense | (licensed|released|distributed|available) under the unlicense
wtfpl | wtfpl | (licensed|released|distributed|available) under the wtfpl
artistic-2 | artistic 2 | spdx license identifier artistic 2 0
artistic | artistic | (licensed|released|distributed|available) under the (perl )?artistic licen[cs]e
python-2 | psf 2 | spdx license identifier psf 2 0
python-2 | python software foundation | (licensed|released|distributed) under the python software foundation licen[cs]e
postgresql | postgresql | (licensed|released|distributed) under the postgresql licen[cs]e
ncsa | ncsa | (licensed|released|distributed) under the (university of illinois )?ncsa( open source)? licen[cs]e
afl-3 | academic free | (licensed|released|distributed) under the academic free licen[cs]e( version)?( 3 0)?
osl-3 | open software | (licensed|released|distributed) under the open software licen[cs]e( version)?( 3 0)?
ofl-1.1 | ofl | spdx license identifier ofl 1 1
ofl-1.1 | open font | (licensed|released|distributed|available) under the (sil )?open font licen[cs]e
odbl-1 | open database | (licensed|released|distributed|available) under the open (data commons open )?database licen[cs]e
odc-by-1 | open data commons attribution | (licensed|released|distributed|available) under the open data commons attribution licen[cs]e
pddl-1 | public domain dedication and | (licensed|released|distributed|available) under the (open data commons )?public domain dedication and licen[cs]e
cdla-permissive | community data | (licensed|released|distributed|available) under the community data licen[cs]e agreement permissive
ogl-3 | open government | contains public sector information licensed under the open government licen[cs]e v3 0
ogl | open government | (licensed|released|published|available) under the open government licen[cs]e
cc0-1 | cc0 | spdx license identifier cc0 1 0
cc0-1 | cc0 | (licensed|released|distributed|available|published) under (a |the )?(creative commons )?cc0
cc-by | creative commons | (is |are )?(licensed|released|distributed|available|published) under (a |the )?creative commons attribution( [1-4] [05])?( international| unported| generic)? licen[cs]e
cc-by-sa | creative commons | (is |are )?(licensed|released|distributed|available|published) under (a |the )?creative commons attribution share ?alike
cc-by-nd | creative commons | (is |are )?(licensed|released|distributed|available|published) under (a |the )?creative commons attribution no ?deriv(ative)?s
cc-by-nc | creative commons | (is |are )?(licensed|released|distributed|available|published) under (a |the )?creative commons attribution non ?commercial
cc-by-nc-sa | creative commons | (is |are )?(licensed|released|distributed|published) under (a |the )?creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | creative commons | (is |are )?(licensed|released|distributed|published) under (a |the )?creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by | creativecommons org | creativecommons org licenses by( [1-4] [05])?
cc-by-sa | creativecommons org | creativecommons org licenses by sa( [1-4] [05])?
cc-by-nd | creativecommons org | creativecommons org licenses by nd( [1-4] [05])?
cc-by-nc | creativecommons org | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd( [1-4] [05])?
cc0-1 | creativecommons org | creativecommons org publicdomain zero 1 0
public-domain | public domain | (released|placed|put|dedicated) (in|into|to) the public domain
public-domain | public domain | (is|are) in the public domain
"""

#: Mere names.
NAMES = """
mit | mit licen | (the )?mit licen[cs]e
x11 | x11 | (the )?x11 licen[cs]e
isc | isc | (the )?isc licen[cs]e
apache-2 | apache | apache (software )?licen[cs]e (version |v )?(2|v2)( 0)?
apache-2 | apache 2 | apache 2( 0)? licen[cs]e
apache | apache | apache (software )?licen[cs]e
bsd-2-clause | bsd | (simplified bsd|bsd 2 clause|2 clause bsd) licen[cs]e
bsd-3-clause | bsd | (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[cs]e
bsd-4-clause | bsd | (original bsd|bsd 4 clause|4 clause bsd) licen[cs]e
0bsd | bsd | (zero clause bsd|0bsd) licen[cs]e
bsd | bsd | bsd( style)? licen[cs]e
gpl-2 | general public | (gnu )?general public licen[cs]e (version |v )?(2|v2)( 0)?
gpl-3 | general public | (gnu )?general public licen[cs]e (version |v )?(3|v3)( 0)?
gpl | general public | (gnu )?general public licen[cs]e
gpl-2 | gpl | (gnu )?gpl ?v?2( 0)?
gpl-3 | gpl | (gnu )?gpl ?v?3( 0)?
lgpl-2.1 | general public | (gnu )?(lesser|library) general public licen[cs]e (version |v )?(2|v2) 1
lgpl-3 | general public | (gnu )?lesser general public licen[cs]e (version |v )?(3|v3)( 0)?
lgpl | general public | (gnu )?(lesser|library) general public licen[cs]e
lgpl-2.1 | lgpl | lgpl ?v?2 1
lgpl-3 | lgpl | lgpl ?v?3( 0)?
agpl-3 | affero | (gnu )?affero general public licen[cs]e( (version |v )?(3|v3)( 0)?)?
agpl-3 | agpl | agpl ?v?3( 0)?
gfdl | free documentation | (gnu )?free documentation licen[cs]e
mpl-1.1 | mozilla public | mozilla public licen[cs]e (version |v )?1 1
mpl-2 | mozilla public | mozilla public licen[cs]e (version |v )?(2|v2)( 0)?
mpl | mozilla public | mozilla public licen[cs]e
epl-1 | eclipse public | eclipse public licen[cs]e (version |v )?(1|v1)( 0)?
epl-2 | eclipse public | eclipse public licen[cs]e (version |v )?(2|v2)( 0)?
epl | eclipse public | eclipse public licen[cs]e
eupl | european union public | european union public licen[cs]e
cddl-1 | common development | common development and distribution licen[cs]e
cpl-1 | common public | common public licen[cs]e
ms-pl | microsoft public | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
boost-1 | boost | boost software licen[cs]e( (version )?1 0)?
busl-1.1 | business source | business source licen[cs]e( 1 1)?
sspl-1 | server side public | server side public licen[cs]e
elastic-2 | elastic | elastic licen[cs]e( 2 0)?
zlib | zlib | zlib( libpng)? licen[cs]e
artistic-2 | artistic | artistic licen[cs]e 2( 0)?
artistic | artistic | artistic licen[cs]e
python-2 | python software foundation | python software foundation licen[cs]e
python-2 | psf | psf licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
php-3 | php | php licen[cs]e( (version )?3 01)?
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
ncsa | ncsa | ncsa( open source)? licen[cs]e
afl-3 | academic free | academic free licen[cs]e
osl-3 | open software | open software licen[cs]e
ofl-1.1 | open font | (sil )?open font licen[cs]e( (version )?1 1)?
odbl-1 | open database | open database licen[cs]e
ogl | open government | open government licen[cs]e
cecill-2.1 | cecill | cecill( (free software )?licen[cs]e)?( 2 1)?
openrail | rail | (bigscience )?open ?rail( m)? licen[cs]e
cc-by | cc by | cc by( [1-4] [05])?
cc-by-sa | cc by sa | cc by sa( [1-4] [05])?
cc-by-nd | cc by nd | cc by nd( [1-4] [05])?
cc-by-nc | cc by nc | cc by nc( [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc-nd | cc by nc nd | cc by nc nd( [1-4] [05])?
cc0-1 | cc0 | (creative commons )?cc0( 1 0)?
creative-commons | creative commons | creative commons licen[cs]e
all-rights-reserved | rights reserved | all rights reserved
some-rights-reserved | rights reserved | some rights reserved
proprietary | proprietary | proprietary and confidential
proprietary | proprietary | (this is |contains )proprietary (software|information)
proprietary | written permission | may not be (reproduced|copied|distributed|published|rewritten or redistributed) without (the )?(prior |express )?written permission
proprietary | end user licen | end user licen[cs]e agreement
unknown-license | licen | (licensed|released|distributed) under (the )?(terms of )?(this|an?|the following) licen[cs]e
"""

#: Texts without any of these hold no wording; the words may stand apart by anything but letters and digits.
GATE = ("licen[cs]", "spdx", "permi(t|ss)", "hereby", "rights reserved", "public domain", "publicdomain", "creative commons", "cc by", "cc0", "gpl",
        "gfdl", "cddl", "eupl", "wtfpl", "cecill", "proprietary", "redistribut", "endorse or promote", "advertising", "apache software",
        "freebsd", "altered source", "misrepresented", "what the fuck", "postgres", "openssl", "university of illinois",
        "good not evil", "buy me a beer", "related (or|and) neighboring", "accompanying software", "artistic", "x consortium")


def parsed(table: str) -> list[list[str]]:
    """[label, keyword, wording] of every line."""
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]
