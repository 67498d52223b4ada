"""Licences in documents, recognised from known sentences and their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: GNU licences by the identifier of their notice: name, version and licence.
GNU_NOTICES = {
    "gpl-free": ("General", "3", "GPL-3.0"),
    "gpl2-free": ("General", "2", "GPL-2.0"),
    "lgpl-free": ("Lesser General", "2.1", "LGPL-2.1"),
    "lgpl3-free": ("Lesser General", "3", "LGPL-3.0"),
    "agpl-free": ("Affero General", "3", "AGPL-3.0"),
}

#: The ways in which a GNU notice gives the version, and whether later ones are allowed too.
GNU_VERSIONS = {
    "": (" as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version", True),
    "-short": (" as published by the Free Software Foundation, either version {}, or (at your option) any later version", True),
    "-only": (" as published by the Free Software Foundation, version {} of the License", False),
    "-only-short": (" as published by the Free Software Foundation, version {}", False),
    "-only-first": (", version {}, as published by the Free Software Foundation", False),
}

#: Sentences of licence texts and file headers, by identifier. A sentence whose
#: beginning varies, as with the name of a holder or program, stands here from
#: its fixed part on.
LICENSE_SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-both": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-notice": "Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc0-dedication": "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-waiver": "waived all copyright and related or neighboring rights to this work",
    "cc0-copy": "You should have received a copy of the CC0 Public Domain Dedication along with this software",
    "public-domain": "This is free and unencumbered software released into the public domain",
} | {
    notice + form: f"under the terms of the GNU {name} Public License{text.format(version)}"
    for notice, (name, version, _) in GNU_NOTICES.items() for form, (text, _) in GNU_VERSIONS.items()
}

#: What the letters in the name of a Creative Commons licence stand for.
CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}

#: Licences by the names that a notice such as "Licensed under the ..." gives them.
NAMED_LICENSES = {
    "MIT License": "MIT",
    "ISC License": "ISC",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "Apache License, Version 2.0": "Apache-2.0",
    "Apache License 2.0": "Apache-2.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "GNU Lesser General Public License, version 3": "LGPL-3.0",
    "GNU Affero General Public License, version 3": "AGPL-3.0",
    "Mozilla Public License, version 2.0": "MPL-2.0",
    "CC0 1.0": "CC0-1.0",
    "MIT": "MIT",
    "Apache 2.0 License": "Apache-2.0",
    "Apache 2.0": "Apache-2.0",
    "3-Clause BSD License": "BSD-3-Clause",
    "2-Clause BSD License": "BSD-2-Clause",
    "MPL 2.0": "MPL-2.0",
} | {
    name.format(kind, version): f"{kind}-{version}{'' if '.' in version else '.0'}"
    for kind, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))
    for name in ("{}v{}", "{} v{}", "{} version {}", "GNU {}v{}", "GNU {} v{}", "GNU {} version {}", "GNU {}, version {}")
} | {
    name: f"CC-{terms}-{version}"
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version, edition, no_derivatives in (("3.0", "Unported", "NoDerivs"), ("4.0", "International", "NoDerivatives"))
    for long_name in ["-".join((CC_TERMS | {"ND": no_derivatives})[t] for t in terms.split("-"))]
    for name in (f"CC {terms} {version}", *(f"Creative Commons {long_name} {version} {edition}{end}" for end in ("", " License")))
}

#: Licences by their SPDX identifiers in lower case.
SPDX_LICENSES = {name.lower(): name for name in [*NAMED_LICENSES.values(), "Unlicense"]} | {
    f"{name}{end}".lower(): f"{name}{'' if end == '-only' else '-or-later'}"
    for _, _, name in GNU_NOTICES.values() for end in ("-only", "-or-later", "+")
}

#: Licences by the sentences that must follow each other. The first rule that
#: fits takes its sentences, so longer rules come before those they contain.
LICENSE_RULES = [
    (("mit-grant", "mit-notice", "mit-warranty"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("isc-grant", "mit-warranty"), "ISC"),
    (("isc-grant",), "ISC"),
    (("isc-grant-both", "mit-warranty"), "ISC"),
    (("isc-grant-both",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("named:Apache-2.0", "apache-use"), "Apache-2.0"),
    (("apache-notice",), "Apache-2.0"),
    (("mpl-form",), "MPL-2.0"),
    (("cc0-dedication", "cc0-copy"), "CC0-1.0"),
    (("cc0-dedication",), "CC0-1.0"),
    (("cc0-waiver",), "CC0-1.0"),
    (("cc0-copy",), "CC0-1.0"),
    (("public-domain",), "Unlicense"),
] + [
    ((notice + form,), f"{license_id}-or-later" if later else license_id)
    for notice, (_, _, license_id) in GNU_NOTICES.items() for form, (_, later) in GNU_VERSIONS.items()
] + [((f"named:{name}",), name) for name in dict.fromkeys([*NAMED_LICENSES.values(), *SPDX_LICENSES.values()])]

#: A full stop (but not that of "v. 2.0"), a colon, or a line without letters
#: and digits, such as an empty line of a comment.
SENTENCE_END = r"(?!(?<=\b[vV])[.]\W+\d)[.!?:](?=\s|$)|\n[^\p{L}\p{N}\n]*(?=\n)"
#: A copyright line without a full stop may come before a notice.
NOTICE_OPENING = r"^((copyright|c)( c)? \d{4} .* )?(this \w+ is )?(made )?(licensed|released|distributed|available|published) under (the |an? )?(terms of (the )?)?"
#: Where to read more may follow a name.
NOTICE_CLOSING = r"^(under .{1,90}?)( license)? (please )?(see|refer to) (the )?(license|licence|copying)( license| file| txt| md)*( (for|in) .*)?$"
#: An expression of identifiers, and what stands between them. An exception
#: that a licence is combined with is no licence.
SPDX_LINE, SPDX_BETWEEN = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)", r"(?i)\s+with\s+[\w.-]+|\s+(and|or)\s+|[()\s]+"
WAIVED_WORK = r"(?<= related or neighboring rights to ).+"


def normalized(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces, one opening for all
    notices that name a licence, and one name for all works in a waiver."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    opened = F.regexp_replace(F.regexp_replace(plain, NOTICE_OPENING, "under "), WAIVED_WORK, "this work")
    return F.regexp_replace(opened, NOTICE_CLOSING, "$1$2")


def known_sentences(spark: SparkSession) -> tuple[Column, Column]:
    """The map from normalized notices to their identifiers, and the licences'
    own sentences as an array of (ending, id), longest first."""
    notices = {f"Licensed under the {name}": f"named:{license_id}" for name, license_id in NAMED_LICENSES.items()}
    sentences = {sentence: name for name, sentence in LICENSE_SENTENCES.items()}
    plain = spark.range(1).select(F.transform(F.array(*map(F.lit, [*notices, *sentences])), normalized)).first()[0]
    named = dict(zip(plain, notices.values()))
    endings = sorted(zip(plain[len(notices):], sentences.values()), key=lambda pair: -len(pair[0]))
    return (
        F.create_map(*[F.lit(x) for pair in named.items() for x in pair]),
        F.array(*[F.struct(F.lit(ending).alias("ending"), F.lit(name).alias("id")) for ending, name in endings]),
    )


def sentence_ids(text: Column, known: tuple[Column, Column]) -> Column:
    """Identifiers of the text's known sentences, in order.

    A sentence may run over several lines. A heading, a copyright line or a
    name may precede a licence's own sentence without a full stop, so that is
    known by its end; the lines before it may hold notices of their own."""
    notices, endings = known
    shortest = min(map(len, LICENSE_SENTENCES.values())) // 2

    def look_up(plain: Column) -> Column:
        ending = F.get(F.filter(endings, lambda k: plain.endswith(k["ending"])), F.lit(0))["id"]
        return F.coalesce(notices[plain], F.when(F.length(plain) >= shortest, ending))

    def lines_and_id(s: Column) -> Column:
        before = F.when(s["id"].isNull(), s["text"]).otherwise(F.regexp_replace(s["text"], r"\n[^\n]*$", ""))
        return F.concat(F.transform(F.transform(F.split(before, "\n"), normalized), look_up), F.array(s["id"]))

    sentences = F.transform(F.split(text, SENTENCE_END), lambda s: F.struct(s.alias("text"), normalized(s).alias("plain")))
    looked_up = F.transform(sentences, lambda s: F.struct(s["text"].alias("text"), look_up(s["plain"]).alias("id")))
    found = F.transform(looked_up, lambda s: F.when(s["text"].contains("\n"), lines_and_id(s)).otherwise(F.array(s["id"])))
    return F.coalesce(F.filter(F.flatten(found), lambda s: s.isNotNull()), F.array().cast("array<string>"))


def spdx_ids(text: Column) -> Column:
    """Identifiers of the licences that SPDX lines name, in order."""
    known = F.create_map(*[F.lit(x) for name, found in SPDX_LICENSES.items() for x in (name, f"named:{found}")])
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), lambda line: F.split(F.lower(line), SPDX_BETWEEN)))
    found = F.filter(F.transform(names, lambda name: known[name]), lambda i: i.isNotNull())
    return F.coalesce(found, F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `license_sentences`, the known sentences of the whole text
    in order, then the licences of its SPDX lines, and `licenses`, the licences whose rules they fulfil, in the
    order of the rules and each once. Both are empty for a text without any,
    and for null. Every row is decided by itself, with no shuffle."""
    mark = lambda names: "".join(f"<{name}>" for name in names)
    rules = F.array(*[F.struct(F.lit(mark(names)).alias("ids"), F.lit(license_id).alias("license")) for names, license_id in LICENSE_RULES])
    start = F.struct(
        F.concat_ws("", F.transform("license_sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">")))).alias("left"),
        F.array().cast("array<string>").alias("licenses"),
    )
    matched = F.aggregate(
        rules, start,
        lambda state, rule: F.when(
            state["left"].contains(rule["ids"]),
            F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"), F.array_append(state["licenses"], rule["license"]).alias("licenses")),
        ).otherwise(state),
        lambda state: F.array_distinct(state["licenses"]),
    )
    sentences = F.concat(sentence_ids(F.col(text), known_sentences(docs.sparkSession)), spdx_ids(F.col(text)))
    return docs.withColumn("license_sentences", sentences).withColumn("licenses", matched)
