"""Signatures of licences, written by hand, in order of priority.

Each line has a label, how sure a match is, a keyword that every match contains, and a pattern.
Patterns are matched in lower case; a space in one stands for any characters between two words,
so 'apache license version 2 0' also matches 'Apache License, Version 2.0'. Of two overlapping
signatures the more special one stands further up.
"""

# What a match is: an identifier made for machines, a sentence of the licence itself, its address,
# a grant that names it, its bare name, or a remark about rights.
CONFIDENCE = {"tag": 1.0, "text": 0.95, "link": 0.9, "grant": 0.85, "name": 0.6, "remark": 0.4}

RULES = """
mit-0               tag    spdx          spdx license identifier mit 0
mit                 tag    spdx          spdx license identifier mit
apache-2.0          tag    spdx          spdx license identifier apache 2 0
gpl-2.0             tag    spdx          spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0             tag    spdx          spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.1            tag    spdx          spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0            tag    spdx          spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0            tag    spdx          spdx license identifier agpl 3 0(?: only| or later)?
bsd-2-clause        tag    spdx          spdx license identifier bsd 2 clause
bsd-3-clause        tag    spdx          spdx license identifier bsd 3 clause
mpl-2.0             tag    spdx          spdx license identifier mpl 2 0
isc                 tag    spdx          spdx license identifier isc
cc0-1.0             tag    spdx          spdx license identifier cc0 1 0
epl-2.0             tag    spdx          spdx license identifier epl 2 0
unlicense           tag    spdx          spdx license identifier unlicense
bsl-1.0             tag    spdx          spdx license identifier bsl 1 0
zlib                tag    spdx          spdx license identifier zlib
other-spdx          tag    spdx          spdx license identifier [a-z][0-9a-z]+(?: [0-9a-z]+){0,4}?

mit                 text   sublicense    permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
mit                 text   hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 text   noninfringement  the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
x11                 text   consortium    except as contained in this notice the name of the x consortium shall not be used in advertising
isc                 text   hereby        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd                text   hereby        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd                text   hereby        permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted
ntp                 text   hereby        permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
bsd-4-clause        text   acknowledgement  all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause        text   endorse       neither the names? of [^.]{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause        text   redistribution  redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd                 text   redistributions  redistributions of source code must retain the above copyright notice
bsd                 text   redistributions  redistributions in binary form must reproduce the above copyright notice
apache-2.0          text   apache        licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0          text   perpetual     each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1          text   apache        the end user documentation included with the redistribution if any must include the following acknowledgment this product includes software developed by the apache software foundation
agpl-3.0            text   affero        (?:terms of the )?gnu affero general public license as published by the free software foundation either version 3
lgpl-3.0            text   lesser        gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.1            text   lesser        gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2.0            text   library       gnu library general public license as published by the free software foundation either version 2
gpl-3.0             text   published     gnu general public license as published by the free software foundation either version 3
gpl-2.0             text   published     gnu general public license as published by the free software foundation either version 2
gpl-2.0             text   published     gnu general public license version 2 as published by the free software foundation
gpl                 text   redistribute  this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl                 text   hope          this program is distributed in the hope that it will be useful but without any warranty
gpl                 text   received      you should have received a copy of the gnu general public license
lgpl                text   received      you should have received a copy of the gnu lesser general public license
agpl                text   received      you should have received a copy of the gnu affero general public license
gfdl                text   documentation permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0             text   mozilla       this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1             text   mozilla       the contents of this file are subject to the mozilla public license version 1 1
epl-2.0             text   eclipse       this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
epl-1.0             text   eclipse       this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
cddl-1.0            text   common        the contents of this file are subject to the terms of the common development and distribution license
cpl-1.0             text   common        this program and the accompanying materials are made available under the terms of the common public license
unlicense           text   unencumbered  this is free and unencumbered software released into the public domain
wtfpl               text   fuck          you just do what the fuck you want to
zlib                text   altered       altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib                text   misrepresented  the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng              text   png           this copy of the libpng notices is provided for your convenience
bsl-1.0             text   hereby        permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
ofl-1.1             text   font          this font software is licensed under the sil open font license version 1 1
ofl-1.1             text   reserved      no modified version of the font software may use the reserved font name
artistic-1.0        text   artistic      the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
artistic-2.0        text   establishes   this license establishes the terms under which a given free software package may be copied
python-2.0          text   python        this license agreement is between the python software foundation psf and the individual or organization
postgresql          text   postgresql    postgresql database management system formerly known as postgres
openssl             text   openssl       this product includes software developed by the openssl project for use in the openssl toolkit
ssleay              text   cryptographic  this product includes cryptographic software written by eric young
curl                text   purpose       permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
beerware            text   beer          you can buy me a beer in return
json                text   evil          the software shall be used for good not evil
sspl-1.0            text   functionality  if you make the functionality of the program or a modified version available to third parties as a service
busl-1.1            text   production    the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
elastic-2.0         text   hosted        you may not provide the software to third parties as a hosted or managed service
cc0-1.0             text   waive         affirmer hereby overtly fully permanently irrevocably and unconditionally waives? abandons and surrenders
creative-commons    text   appropriate   you must give appropriate credit provide a link to the license and indicate if changes were made
eupl-1.2            text   eupl          licensed under the eupl version 1 2
openrail-m          text   restrictions  use based restrictions as referenced in paragraph 5 must be included
llama-community     text   monthly       greater than 700 million monthly active users
proprietary         text   confidential  this (?:software|document|file) (?:is|contains) (?:the )?confidential and proprietary
proprietary         text   reproduced    no part of this (?:publication|book|work|document|site|website) may be reproduced
proprietary         text   unauthorized  unauthorized (?:copying|reproduction|use|distribution) of this (?:file|software|material|document|work)[^.]{0,80}? is (?:strictly )?prohibited

cc-by-nc-nd-4.0     link   creativecommons  creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0     link   creativecommons  creativecommons org licenses by nc nd 3 0
cc-by-nc-sa-4.0     link   creativecommons  creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0     link   creativecommons  creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0        link   creativecommons  creativecommons org licenses by nc 4 0
cc-by-nc-3.0        link   creativecommons  creativecommons org licenses by nc 3 0
cc-by-nd-4.0        link   creativecommons  creativecommons org licenses by nd 4 0
cc-by-nd-3.0        link   creativecommons  creativecommons org licenses by nd 3 0
cc-by-sa-4.0        link   creativecommons  creativecommons org licenses by sa 4 0
cc-by-sa-3.0        link   creativecommons  creativecommons org licenses by sa 3 0
cc-by-sa-2.5        link   creativecommons  creativecommons org licenses by sa 2 5
cc-by-4.0           link   creativecommons  creativecommons org licenses by 4 0
cc-by-3.0           link   creativecommons  creativecommons org licenses by 3 0
cc-by-2.5           link   creativecommons  creativecommons org licenses by 2 5
cc-by-2.0           link   creativecommons  creativecommons org licenses by 2 0
cc0-1.0             link   creativecommons  creativecommons org publicdomain zero 1 0
public-domain       link   creativecommons  creativecommons org publicdomain mark 1 0
creative-commons    link   creativecommons  creativecommons org licenses
apache-2.0          link   apache        apache org licenses license 2 0
apache-1.1          link   apache        apache org licenses license 1 1
gpl-2.0             link   gnu           gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0             link   gnu           gnu org licenses gpl 3 0
lgpl-2.1            link   gnu           gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0            link   gnu           gnu org licenses lgpl 3 0
agpl-3.0            link   gnu           gnu org licenses agpl 3 0
gfdl                link   gnu           gnu org (?:licenses|copyleft) fdl
gpl                 link   gnu           gnu org (?:licenses|copyleft)(?: gpl)?
mpl-2.0             link   mozilla       mozilla org (?:en us )?mpl 2 0
mpl-1.1             link   mozilla       mozilla org mpl mpl 1 1
epl-2.0             link   eclipse       eclipse org (?:legal|org documents) epl (?:2 0|v20)
epl-1.0             link   eclipse       eclipse org (?:legal|org documents) epl v10
mit                 link   opensource    opensource org licen[sc]es?(?: licenses)? mit(?: license)?
bsd-2-clause        link   opensource    opensource org licen[sc]es? bsd 2 clause
bsd-3-clause        link   opensource    opensource org licen[sc]es? bsd 3 clause
isc                 link   opensource    opensource org licen[sc]es? isc
artistic-2.0        link   opensource    opensource org licen[sc]es? artistic (?:license )?2 0
bsl-1.0             link   boost         boost org license 1 0
ofl-1.1             link   sil           scripts sil org ofl
unlicense           link   unlicense     unlicense org
wtfpl               link   wtfpl         wtfpl net
odbl-1.0            link   opendatacommons  opendatacommons org licenses odbl
odc-by-1.0          link   opendatacommons  opendatacommons org licenses by
pddl-1.0            link   opendatacommons  opendatacommons org licenses pddl
eupl                link   joinup        joinup ec europa eu[^,]{0,80}? eupl
ogl-uk-3.0          link   nationalarchives  nationalarchives gov uk doc open government licence version 3
cecill              link   cecill        cecill info licences
etalab-2.0          link   etalab        etalab gouv fr[^,]{0,60}? licence
sspl-1.0            link   mongodb       mongodb com licensing server side public license

cc-by-nc-nd-4.0     grant  cc            cc by nc nd 4 0
cc-by-nc-nd         grant  cc            cc by nc nd(?: [123] [05])?
cc-by-nc-sa-4.0     grant  cc            cc by nc sa 4 0
cc-by-nc-sa         grant  cc            cc by nc sa(?: [123] [05])?
cc-by-nc-4.0        grant  cc            cc by nc 4 0
cc-by-nc            grant  cc            cc by nc(?: [123] [05])?
cc-by-nd-4.0        grant  cc            cc by nd 4 0
cc-by-nd            grant  cc            cc by nd(?: [123] [05])?
cc-by-sa-4.0        grant  cc            cc by sa 4 0
cc-by-sa-3.0        grant  cc            cc by sa 3 0
cc-by-sa            grant  cc            cc by sa(?: [12] [05])?
cc-by-4.0           grant  cc            cc by 4 0
cc-by-3.0           grant  cc            cc by 3 0
cc-by-2.0           grant  cc            cc by 2 [05]
cc0-1.0             grant  cc0           cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd         grant  creative      creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa         grant  creative      creative commons attribution non ?commercial share ?alike
cc-by-nc            grant  creative      creative commons attribution non ?commercial
cc-by-nd            grant  creative      creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa            grant  creative      creative commons attribution share ?alike
cc0-1.0             grant  creative      creative commons zero
cc-by               grant  creative      creative commons attribution
apache-2.0          grant  apache        (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?
apache-1.1          grant  apache        apache (?:software )?licen[sc]e (?:version |v)?1 1
apache-1.0          grant  apache        apache (?:software )?licen[sc]e (?:version |v)?1 0
apache-2.0          grant  apache        apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?
apache-2.0          grant  apache        apache 2 0 licen[sc]e
mit-0               grant  mit           mit no attribution
mit                 grant  mit           (?:licensed|released|distributed|available|published|covered) under (?:the )?(?:terms of the )?(?:permissive )?mit(?: x11)? licen[sc]e
mit                 grant  mit           licen[sc]e mit
bsd-4-clause        grant  bsd           (?:4|four) clause bsd
bsd-3-clause        grant  bsd           (?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e|bsd 3 clause
bsd-2-clause        grant  bsd           (?:2|two) clause bsd|simplified bsd licen[sc]e|freebsd licen[sc]e|bsd 2 clause
0bsd                grant  bsd           zero clause bsd|0bsd
bsd                 grant  bsd           (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?bsd(?: style)? licen[sc]e
agpl-3.0            grant  affero        (?:gnu )?affero general public licen[sc]e (?:version |v)?3(?: 0)?
agpl                grant  affero        (?:gnu )?affero general public licen[sc]e
lgpl-3.0            grant  lesser        (?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?
lgpl-2.1            grant  lesser        (?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1
lgpl                grant  lesser        (?:gnu )?lesser general public licen[sc]e
lgpl-2.0            grant  library       (?:gnu )?library general public licen[sc]e
gpl-3.0             grant  general       (?:gnu )?general public licen[sc]e (?:version |v)?3(?: 0)?
gpl-2.0             grant  general       (?:gnu )?general public licen[sc]e (?:version |v)?2(?: 0)?
gpl-1.0             grant  general       (?:gnu )?general public licen[sc]e (?:version |v)?1(?: 0)?
gpl                 grant  general       gnu general public licen[sc]e
agpl-3.0            grant  agpl          agpl ?v?3(?: 0)?
lgpl-3.0            grant  lgpl          lgpl ?v?3(?: 0)?
lgpl-2.1            grant  lgpl          lgpl ?v?2 1
gpl-3.0             grant  gpl           (?:gnu )?gpl ?v?3(?: 0)?
gpl-2.0             grant  gpl           (?:gnu )?gpl ?v?2(?: 0)?
gfdl                grant  documentation  gnu free documentation licen[sc]e
mpl-2.0             grant  mozilla       mozilla public licen[sc]e (?:version |v ?)?2(?: 0)?
mpl-1.1             grant  mozilla       mozilla public licen[sc]e (?:version |v ?)?1 1
mpl                 grant  mozilla       mozilla public licen[sc]e
epl-2.0             grant  eclipse       eclipse public licen[sc]e (?:version |v ?)?2(?: 0)?
epl-1.0             grant  eclipse       eclipse public licen[sc]e (?:version |v ?)?1(?: 0)?
epl                 grant  eclipse       eclipse public licen[sc]e
edl-1.0             grant  eclipse       eclipse distribution licen[sc]e
cddl                grant  cddl          cddl(?: (?:version |v)?1 [01])?
cddl                grant  development   common development and distribution licen[sc]e
cpl-1.0             grant  common        common public licen[sc]e
ipl-1.0             grant  ibm           ibm public licen[sc]e
ms-pl               grant  microsoft     microsoft public licen[sc]e
ms-rl               grant  microsoft     microsoft reciprocal licen[sc]e
eupl                grant  european      european union public licen[sc]e
eupl-1.2            grant  eupl          eupl (?:version |v)?1 2
osl-3.0             grant  open          open software licen[sc]e (?:version |v)?3(?: 0)?
afl-3.0             grant  academic      academic free licen[sc]e
ecl-2.0             grant  educational   educational community licen[sc]e
ncsa                grant  illinois      university of illinois (?:ncsa )?open source licen[sc]e
artistic-2.0        grant  artistic      artistic licen[sc]e (?:version |v)?2(?: 0)?
artistic-1.0        grant  artistic      (?:perl )?artistic licen[sc]e
bsl-1.0             grant  boost         boost software licen[sc]e
busl-1.1            grant  business      business source licen[sc]e
sspl-1.0            grant  server        server side public licen[sc]e
elastic-2.0         grant  elastic       elastic licen[sc]e
polyform            grant  polyform      polyform (?:noncommercial|small business|perimeter|shield|strict) licen[sc]e
commons-clause      grant  clause        commons clause
ofl-1.1             grant  font          (?:sil )?open font licen[sc]e
ubuntu-font         grant  font          ubuntu font licen[sc]e
isc                 grant  isc           isc licen[sc]e
zlib                grant  zlib          zlib(?: libpng)? licen[sc]e
python-2.0          grant  python        python software foundation licen[sc]e
python-2.0          grant  psf           psf licen[sc]e(?: agreement)?
php-3.01            grant  php           php licen[sc]e (?:version |v)?3 0[01]?
ruby                grant  ruby          ruby(?: s)? licen[sc]e
postgresql          grant  postgresql    postgresql licen[sc]e
vim                 grant  vim           vim licen[sc]e
tcl                 grant  tcl           tcl tk licen[sc]e
latex               grant  latex         latex project public licen[sc]e
qpl-1.0             grant  public        q public licen[sc]e
nasa-1.3            grant  nasa          nasa open source agreement
apple-2.0           grant  apple         apple public source licen[sc]e
intel-acpi          grant  intel         intel (?:acpi|simplified) (?:software )?licen[sc]e
cecill              grant  cecill        cecill(?: [bc])?(?: licen[sc]e)?
mulan-2.0           grant  mulan         mulan (?:psl|permissive software licen[sc]e)(?: v2)?
blueoak-1.0.0       grant  oak           blue oak model licen[sc]e
upl-1.0             grant  universal     universal permissive licen[sc]e
unlicense           grant  unlicense     the unlicense
wtfpl               grant  wtfpl         wtfpl
beerware            grant  beerware      beerware(?: licen[sc]e)?
odbl-1.0            grant  database      open (?:data commons open )?database licen[sc]e
odbl-1.0            grant  odbl          odbl(?: (?:v)?1 0)?
odc-by-1.0          grant  commons       open data commons attribution licen[sc]e
pddl-1.0            grant  dedication    public domain dedication and licen[sc]e
cdla                grant  community     community data licen[sc]e agreement (?:permissive|sharing)
ogl-uk              grant  government    open government licen[sc]e
etalab-2.0          grant  ouverte       licence ouverte
free-art            grant  art           free art licen[sc]e|licence art libre
openrail            grant  openrail      (?:creativeml |bigscience |bigcode )?openrail(?: [ms])?(?: licen[sc]e)?
llama-community     grant  llama         llama (?:[234](?: [0-9])? )?community licen[sc]e
gemma               grant  gemma         gemma terms of use
ogl-1.0a            grant  game          open game licen[sc]e
public-domain       grant  domain        (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain       grant  domain        (?:is|are) in the public domain
proprietary         grant  proprietary   (?:under a )?proprietary licen[sc]e
eula                grant  user          end user licen[sc]e agreement

mit                 name   mit           (?:the )?(?:expat )?mit licen[sc]e
apache              name   apache        (?:the )?apache (?:software )?licen[sc]e
bsd                 name   bsd           bsd(?: style| like)? licen[sc]e
gpl                 name   general       general public licen[sc]e
gpl                 name   gpl           (?:gnu )?gpl
lgpl                name   lgpl          (?:gnu )?lgpl
agpl                name   agpl          (?:gnu )?agpl
mpl                 name   mpl           mpl 2 0
cc-by               name   cc            cc by
creative-commons    name   creative      creative commons(?: licen[sc]e)?
public-domain       name   domain        public domain
copyleft            name   copyleft      copyleft

reserved            remark reserved      all rights (?:are )?reserved
reserved            remark reserved      some rights reserved
reserved            remark vorbehalten   alle rechte vorbehalten
reserved            remark droits        tous droits r[^a-z]{1,2}serv[^a-z]{1,2}s
reserved            remark derechos      (?:todos los )?derechos reservados
reserved            remark direitos      (?:todos os )?direitos reservados
reserved            remark diritti       (?:tutti i )?diritti riservati
copyright           remark copyright     copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?
copyright           remark copyright     copyright (?:holder|owner)s?
no-license          remark without       (?:may not be|do not) (?:use|used|copy|copied|reproduce|reproduced|republish|republished) without (?:prior |express |written )*permission
""".strip()
