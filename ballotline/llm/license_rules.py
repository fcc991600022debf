"""Signature rules for licences and rights notices, in order of priority.

A rule is (label, keyword, pattern, confidence).  Patterns are matched on a text's
lower-case words joined by single spaces, so "CC BY-NC 4.0" reads "cc by nc 4 0".
The keyword is a word that every match contains.  Earlier rules win over later
ones inside the same stretch of text.
"""

from __future__ import annotations

from typing import NamedTuple

from ballotline.llm.license_identifiers import IDENTIFIERS


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


# Sentences that only the licence itself or its grant contains.
GRANTS = [
    ("mit", "charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-0", "warranties", r"the software is provided as is and the author disclaims all warranties with regard"),
    ("bsd-4", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3", "endorse", r"neither the name of [\w ]{1,80}? may be used to endorse or promote products"),
    ("bsd-2", "binary", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("agpl", "affero", r"under the terms of the gnu affero general public license"),
    ("lgpl", "lesser", r"under the terms of the gnu lesser general public license"),
    ("lgpl", "library", r"under the terms of the gnu library general public license"),
    ("gpl", "gnu", r"under the terms of the gnu general public license"),
    ("gfdl", "documentation", r"under the terms of the gnu free documentation license"),
    ("mpl", "mozilla", r"subject to the terms of the mozilla public license"),
    ("epl", "eclipse", r"made available under the terms of the eclipse public license"),
    ("cddl", "distribution", r"subject to the terms of the common development and distribution license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("boost", "boost", r"distributed under the boost software license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("ofl", "font", r"this font software is licensed under the sil open font license"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("psf", "python", r"python software foundation license"),
    ("artistic", "artistic", r"under the (?:terms of the )?artistic license"),
    ("cc0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|use|distribution) of this"),
    ("no-redistribution", "redistribute", r"(?:do|may|must) not (?:copy or )?redistribute"),
    ("no-training", "train", r"may not be used to train (?:machine learning|ai|artificial intelligence|language) models"),
]

# Other typical sentences of licences and notices, for texts that quote only a part.
SENTENCES = [
    ("mit", "notice",
     r"the above copyright notice and this permission notice shall be included in all copies or substantial "
     r"portions of the software"),
    ("mit", "authors",
     r"in no event shall the authors or copyright holders be liable for any claim damages or other "
     r"liability"),
    ("mit", "sublicense",
     r"rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("isc", "appear", r"provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "tortious",
     r"special direct indirect or consequential damages or any damages whatsoever resulting from loss of "
     r"use data or profits whether in an action of contract negligence or other tortious action"),
    ("x11", "consortium",
     r"except as contained in this notice the name of the x consortium shall not be used in advertising"),
    ("ncsa", "redistributions",
     r"redistributions of source code must retain the above copyright notice this list of conditions and "
     r"the following disclaimers"),
    ("bsd", "redistributions",
     r"redistributions of source code must retain the above copyright notice this list of conditions and "
     r"the following disclaimer"),
    ("bsd", "redistributions",
     r"redistributions in binary form must reproduce the above copyright notice this list of conditions and "
     r"the following disclaimer"),
    ("bsd", "exemplary",
     r"be liable for any direct indirect incidental special exemplary or consequential damages including "
     r"but not limited to procurement of substitute goods"),
    ("bsd", "disclaimed",
     r"the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("bsd-3", "endorse",
     r"(?:name|names) of (?:its|the|any) (?:contributors|copyright holders?|authors?) may (?:not )?be used "
     r"to endorse or promote products derived from this software"),
    ("bsd-3-clause-clear", "patent",
     r"no express or implied licenses to any party s patent rights are granted by this license"),
    ("apache-2.0", "compliance",
     r"you may not use this file except in compliance with the license you may obtain a copy of the license "
     r"at https? (?:www )?apache"),
    ("apache-2.0", "irrevocable",
     r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
     r"irrevocable copyright license"),
    ("apache-2.0", "irrevocable",
     r"perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this "
     r"section patent license"),
    ("apache-2.0", "derivative",
     r"you must give any other recipients of the work or derivative works a copy of this license"),
    ("apache-2.0", "prominent",
     r"you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("apache-2.0", "notice", r"if the work includes a notice text file as part of its distribution"),
    ("apache-2.0", "conspicuously",
     r"any work that is conspicuously marked or otherwise designated in writing by the copyright owner as "
     r"not a contribution"),
    ("apache-2.0", "basis",
     r"unless required by applicable law or agreed to in writing software distributed under the license is "
     r"distributed on an as is basis"),
    ("apache-1.1", "apache", r"products derived from this software may not be called apache"),
    ("gpl", "freedom", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl", "copyleft",
     r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl", "freedom", r"when we speak of free software we are referring to freedom not price"),
    ("gpl", "useful", r"this program is distributed in the hope that it will be useful but without any warranty"),
    ("gpl", "received", r"you should have received a copy of the gnu general public license along with"),
    ("gpl", "absolutely", r"comes with absolutely no warranty for details type show w"),
    ("gpl", "redistribute", r"this is free software and you are welcome to redistribute it under certain conditions"),
    ("gpl-2", "verbatim",
     r"you may copy and distribute verbatim copies of the program s source code as you receive it"),
    ("gpl-2", "whole",
     r"you must cause any work that you distribute or publish that in whole or in part contains or is "
     r"derived from the program"),
    ("gpl-2", "accompany", r"accompany it with the complete corresponding machine readable source code"),
    ("gpl-3", "convey", r"you may convey verbatim copies of the program s source code as you receive it"),
    ("gpl-3", "convey",
     r"you may convey a work based on the program or the modifications to produce it from the program"),
    ("gpl-3", "technological", r"no covered work shall be deemed part of an effective technological measure"),
    ("gpl-3", "propagate",
     r"to propagate a work means to do anything with it that without permission would make you directly or "
     r"secondarily liable"),
    ("lgpl", "received",
     r"you should have received a copy of the gnu (?:lesser|library) general public license along with"),
    ("lgpl", "useful", r"this library is distributed in the hope that it will be useful but without any warranty"),
    ("lgpl-2.1", "library",
     r"a program that contains no derivative of any portion of the library but is designed to work with the "
     r"library"),
    ("lgpl-2.1", "successor", r"it also counts as the successor of the gnu library public license"),
    ("lgpl-3", "combined",
     r"a combined work is a work produced by combining or linking an application with the library"),
    ("agpl", "received", r"you should have received a copy of the gnu affero general public license along with"),
    ("agpl-3", "remotely", r"all users interacting with it remotely through a computer network"),
    ("agpl-3", "cooperation",
     r"specifically designed to ensure cooperation with the community in the case of network server "
     r"software"),
    ("gfdl", "invariant", r"with no invariant sections no front cover texts and no back cover texts"),
    ("gfdl", "document",
     r"permission is granted to copy distribute and or modify this document under the terms of the gnu free "
     r"documentation license"),
    ("gfdl", "textbook",
     r"the purpose of this license is to make a manual textbook or other functional and useful document "
     r"free"),
    ("gpl-exception", "exception",
     r"as a special exception the copyright holders of this library give you permission to link this "
     r"library with independent modules"),
    ("gpl-exception", "openssl",
     r"permission to link the code of (?:portions of )?this program with the openssl library"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl-2.0", "incompatible",
     r"this source code form is incompatible with secondary licenses as defined by the mozilla public "
     r"license"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-1.1", "initial", r"the initial developer of the original code is"),
    ("npl", "netscape", r"the contents of this file are subject to the netscape public license"),
    ("epl", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("epl", "eclipse",
     r"this program and the accompanying materials are made available under the terms of the eclipse public "
     r"license"),
    ("epl", "recipient",
     r"any use reproduction or distribution of the program constitutes recipient s acceptance of this "
     r"agreement"),
    ("cpl", "common", r"the accompanying program is provided under the terms of this common public license"),
    ("ipl", "ibm", r"the accompanying program is provided under the terms of this ibm public license"),
    ("cddl", "cddl", r"when distributing covered code include this cddl header in each file"),
    ("eupl", "eupl", r"licensed under the eupl"),
    ("eupl", "licence", r"you may not use this work except in compliance with the licence"),
    ("osl", "open", r"licensed under the open software license version"),
    ("afl", "academic", r"licensed under the academic free license version"),
    ("zlib", "misrepresented",
     r"altered source versions must be plainly marked as such and must not be misrepresented as being the "
     r"original software"),
    ("zlib", "altered", r"this notice may not be removed or altered from any source distribution"),
    ("zlib", "freely",
     r"permission is granted to anyone to use this software for any purpose including commercial "
     r"applications and to alter it and redistribute it freely"),
    ("boost", "accompanying",
     r"to any person or organization obtaining a copy of the software and accompanying documentation "
     r"covered by this license"),
    ("boost", "object",
     r"unless such copies or derivative works are solely in the form of machine executable object code "
     r"generated by a source language processor"),
    ("unlicense", "heirs",
     r"we make this dedication for the benefit of the public at large and to the detriment of our heirs and "
     r"successors"),
    ("unlicense", "relinquishment",
     r"an overt act of relinquishment in perpetuity of all present and future rights to this software under "
     r"copyright law"),
    ("unlicense", "compile", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("ofl", "font",
     r"neither the font software nor any of its individual components in original or modified versions may "
     r"be sold by itself"),
    ("ofl", "reserved", r"no modified version of the font software may use the reserved font name"),
    ("ofl", "font",
     r"the goals of the open font license ofl are to stimulate worldwide development of collaborative font "
     r"projects"),
    ("openssl", "openssl",
     r"the names openssl toolkit and openssl project must not be used to endorse or promote products"),
    ("openssl", "cryptographic", r"this product includes cryptographic software written by eric young"),
    ("psf", "psf", r"psf is making python available to licensee on an as is basis"),
    ("psf", "psf", r"psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("psf", "licensee", r"by copying installing or otherwise using python licensee agrees to be bound"),
    ("php", "php", r"products derived from this software may not be called php"),
    ("php", "php", r"this product includes php software freely available from"),
    ("artistic", "artistic",
     r"the intent of this document is to state the conditions under which a package may be copied such that "
     r"the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "restriction",
     r"you are permitted to use the standard version and create and use modified versions for any purpose "
     r"without restriction"),
    ("perl", "perl", r"you can redistribute it and or modify it under the same terms as perl(?: itself)?"),
    ("ruby", "ruby", r"you can redistribute it and or modify it under the same terms as ruby"),
    ("postgresql", "california",
     r"in no event shall the university of california be liable to any party for direct indirect special "
     r"incidental or consequential damages"),
    ("postgresql", "documentation",
     r"permission to use copy modify and distribute this software and its documentation for any purpose "
     r"without fee and without a written agreement is hereby granted"),
    ("hpnd", "documentation",
     r"permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation "
     r"for any purpose is hereby granted without fee"),
    ("isc", "fee",
     r"permission to use copy modify and distribute this software for any purpose with or without fee is "
     r"hereby granted provided that the above copyright notice"),
    ("libpng", "png", r"the png reference library is supplied as is"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("freetype", "freetype", r"portions of this software are copyright (?:\w+ )?(?:\d+ )?the freetype project"),
    ("w3c", "obtaining",
     r"by obtaining (?:using and or copying )?this work you the licensee agree that you have read "
     r"understood and will comply"),
    ("vim", "vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("zope", "zope", r"this software is subject to the provisions of the zope public license"),
    ("ms-pl", "infringed",
     r"if you bring a patent claim against any contributor over patents that you claim are infringed by the "
     r"software"),
    ("ms-pl", "accept",
     r"this license governs use of the accompanying software if you use the software you accept this "
     r"license"),
    ("cecill", "cecill", r"this software is governed by the cecill(?: [abc])? license under french law"),
    ("cecill", "requirements", r"encouraged to load and test the software s suitability as regards their requirements"),
    ("sspl", "service",
     r"if you make the functionality of the program or a modified version available to third parties as a "
     r"service"),
    ("busl", "production",
     r"the licensor hereby grants you the right to copy modify create derivative works redistribute and "
     r"make non production use of the licensed work"),
    ("busl", "anniversary",
     r"effective on the change date or the fourth anniversary of the first publicly available distribution"),
    ("elastic-2.0", "hosted", r"you may not provide the software to third parties as a hosted or managed service"),
    ("commons-clause", "sell",
     r"the grant of rights under the license will not include and the license does not grant to you the "
     r"right to sell the software"),
    ("polyform-noncommercial", "noncommercial", r"any noncommercial purpose is a permitted purpose"),
    ("openrail", "restrictions", r"use based restrictions as referenced in (?:paragraph 5|attachment a)"),
    ("llama", "llama", r"built with (?:meta )?llama"),
    ("llama", "meta", r"meta llama [\d ]{1,5} is licensed under the llama [\d ]{1,5} community license"),
    ("gemma", "gemma", r"gemma is provided under and subject to the gemma terms of use"),
    ("cc0", "affirmer",
     r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and "
     r"surrenders"),
    ("cc", "creative", r"this work is licensed under (?:a|the) creative commons"),
    ("cc", "creative",
     r"except where otherwise noted (?:the )?content on this (?:site|website|page) is licensed under a "
     r"creative commons"),
    ("cc", "exercising",
     r"by exercising the licensed rights defined below you accept and agree to be bound by the terms and "
     r"conditions of this creative commons"),
    ("cc", "credit",
     r"you must give appropriate credit provide a link to the license and indicate if changes were made"),
    ("cc-by-nc", "commercial", r"you may not use the material for commercial purposes"),
    ("cc-by-sa", "contributions",
     r"if you remix transform or build upon the material you must distribute your contributions under the "
     r"same license as the original"),
    ("cc-by-nd", "distribute",
     r"if you remix transform or build upon the material you may not distribute the modified material"),
    ("odbl", "database", r"this [\w ]{1,60}? is made available under the open database license"),
    ("odbl", "database",
     r"any rights in individual contents of the database are licensed under the database contents license"),
    ("ogl", "government", r"contains public sector information licensed under the open government licence"),
    ("public-domain", "domain",
     r"this (?:work|file|software|code|document|image) (?:is|has been) (?:released|placed|dedicated) "
     r"(?:in|into|to) the public domain"),
    ("proprietary", "confidential",
     r"this (?:document|file|software|material|email) contains (?:proprietary and )?confidential "
     r"information"),
    ("proprietary", "secrets", r"contains trade secrets (?:and|or) (?:proprietary|confidential) information"),
    ("proprietary", "disclose", r"you (?:may|shall|must) not disclose copy or distribute"),
    ("proprietary", "engineer", r"you (?:may|shall|must) not (?:\w+ ){0,6}reverse engineer"),
    ("proprietary", "licensed", r"(?:this|the) software is licensed not sold"),
    ("proprietary", "agreement",
     r"use of this software is governed by the (?:terms of the )?(?:end user )?license agreement"),
    ("no-redistribution", "reproduced",
     r"no part of this (?:publication|book|document|work|site|website) may be reproduced"),
    ("no-redistribution", "written",
     r"without the (?:express |prior |express prior |prior express )?written (?:permission|consent) of the "
     r"(?:publisher|author|copyright (?:owner|holder))"),
    ("no-redistribution", "rewritten", r"this material may not be published broadcast rewritten or redistributed"),
    ("no-commercial", "commercial", r"(?:for )?(?:personal and )?non commercial use only"),
    ("no-training", "mining",
     r"(?:text and )?data mining (?:is|are) (?:not permitted|prohibited|reserved|expressly reserved)"),
    ("no-training", "training",
     r"(?:may|must|shall) not be used (?:for|in) (?:the )?training (?:of )?(?:machine "
     r"learning|ai|artificial intelligence|language|generative)"),
]

# Licence names: label, a word of the name, the name, and the versions it came in.
NAMED = [
    ("apache", "apache", r"apache(?: software)? licen[cs]e", ("1.0", "1.1", "2.0")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1.0", "3.0", "3")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ("2.1", "3.0", "3")),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ("2.0", "2")),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e", ("1", "2.0", "2", "3.0", "3")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1.0", "2.0")),
    ("eupl", "european", r"european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("cddl", "distribution", r"common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("osl", "open", r"open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic", r"academic free licen[cs]e", ("1.1", "2.0", "2.1", "3.0")),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1.0", "2.0")),
    ("boost", "boost", r"boost software licen[cs]e", ("1.0",)),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("ogl", "government", r"open government licen[cs]e", ("1.0", "2.0", "3.0")),
    ("odbl", "database", r"open database licen[cs]e", ("1.0",)),
    ("odc-by", "attribution", r"open data commons attribution licen[cs]e", ("1.0",)),
    ("pddl", "domain", r"public domain dedication and licen[cs]e", ("1.0",)),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", ()),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", ()),
    ("cpl", "common", r"common public licen[cs]e", ("1.0",)),
    ("ipl", "ibm", r"ibm public licen[cs]e", ("1.0",)),
    ("cecill", "cecill", r"cecill(?: free software)? licen[cs]e", ("1.0", "1.1", "2.0", "2.1")),
    ("php", "php", r"php licen[cs]e", ("3.0", "3.01")),
    ("zope", "zope", r"zope public licen[cs]e", ("1.1", "2.0", "2.1")),
    ("sspl", "server", r"server side public licen[cs]e", ("1",)),
    ("busl", "business", r"business source licen[cs]e", ("1.0", "1.1")),
    ("elastic", "elastic", r"elastic licen[cs]e", ("1.0", "2.0")),
    ("commons-clause", "commons", r"commons clause", ("1.0",)),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ()),
    ("mit", "mit", r"mit licen[cs]e", ()),
    ("isc", "isc", r"isc licen[cs]e", ()),
    ("bsd-4", "bsd", r"(?:4|four) clause bsd", ()),
    ("bsd-3", "bsd", r"(?:3|three) clause bsd", ()),
    ("bsd-2", "bsd", r"(?:2|two) clause bsd", ()),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", ()),
    ("zlib", "zlib", r"zlib licen[cs]e", ()),
    ("vim", "vim", r"vim licen[cs]e", ()),
    ("ruby", "ruby", r"ruby licen[cs]e", ()),
    ("x11", "x11", r"x11 licen[cs]e", ()),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e", ()),
    ("llama", "llama", r"llama (?:2|3) community licen[cs]e", ()),
    ("openrail", "openrail", r"openrail(?: m)?(?: licen[cs]e)?", ()),
]

# Creative Commons terms: as letters, and in words.
CC_TERMS = [
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s"),
    ("cc-by", "by", "attribution"),
]
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Mentions that say little by themselves.
MENTIONS = [
    ("cc0", "cc0", r"cc0(?: 1 0)?", 0.8),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", 0.7),
    ("gpl", "gpl", r"gpl(?: v? ?[123](?: 0)?)?", 0.6),
    ("lgpl", "lgpl", r"lgpl(?: v? ?[23](?: [01])?)?", 0.6),
    ("agpl", "agpl", r"agpl(?: v? ?[13](?: 0)?)?", 0.6),
    # Written in one word, as in GPLv3 or LGPLv2.1, each is a keyword of its own.
    *[(family, f"{family}{joined}", rf"{family}{joined}(?: [01])?", 0.6) for family in ("gpl", "lgpl", "agpl")
      for joined in ("v1", "v2", "v3", "1", "2", "3")],
    *[(family, f"{family}v", rf"{family}v(?: [123](?: [01])?)?", 0.6) for family in ("gpl", "lgpl", "agpl")],
    ("copyright-notice", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d", 0.5),
    ("reserved", "reserved", r"all rights reserved", 0.5),
    ("reserved", "réservés", r"tous droits réservés", 0.5),
    ("reserved", "vorbehalten", r"alle rechte vorbehalten", 0.5),
    ("reserved", "reservados", r"todos los derechos reservados", 0.5),
]


def words_of(text: str) -> str:
    """A version or identifier as it reads in normalised words."""
    return text.lower().replace(".", " ").replace("-", " ")


def identifier_labels() -> dict[str, str]:
    """Every short identifier as it reads in normalised words, and its label."""
    return {words_of(name): name.lower() for name in IDENTIFIERS}


def signatures() -> list[Signature]:
    """All rules, the most specific first: grants, other sentences, names with a version, names, mentions."""
    rules = [Signature(label, keyword, pattern, 1.0) for label, keyword, pattern in GRANTS]
    rules += [Signature(label, keyword, pattern, 0.9) for label, keyword, pattern in SENTENCES]
    for label, keyword, name, versions in NAMED:
        rules += [Signature(f"{label}-{version}", keyword, rf"{name}(?: version| v)? {words_of(version)}", 0.9)
                  for version in sorted(versions, key=len, reverse=True)]
    for label, letters, terms in CC_TERMS:
        for version in CC_VERSIONS:
            rules.append(Signature(f"{label}-{version}", "cc", f"cc {letters} {words_of(version)}", 0.9))
            rules.append(Signature(f"{label}-{version}", "creative",
                                   f"creative commons {terms}(?: international| unported| generic)? {words_of(version)}", 0.9))
        rules.append(Signature(label, "cc", f"cc {letters}", 0.7))
        rules.append(Signature(label, "creative", f"creative commons {terms}", 0.8))
    rules += [Signature(label, keyword, name, 0.8) for label, keyword, name, _ in NAMED]
    return rules + [Signature(*mention) for mention in MENTIONS]
