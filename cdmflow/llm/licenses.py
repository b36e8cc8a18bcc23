"""Short license notices in texts, found in spite of small errors."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Further notices: other licenses, other spellings, and the first words of well-known license texts.
NOTICES = PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "mit licence": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: One error is allowed for so many characters of a notice.
PER_ERROR = 12
#: Lower-case letters, digits and all bytes of non-ASCII characters stay, other bytes part words.
SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
PLACES = pa.list_(pa.struct([("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()), ("text", pa.string())]))


def spaced_words(text: str | None) -> str:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case, with one space before and after each."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(SPACED).split()
    return b" ".join([b"", *words, b""]).decode("utf-8", "surrogatepass") if words else " "


class Search:
    """Finds notices with few errors.

    A notice that may have k errors is cut into k + 1 pieces. However the errors
    fall, one piece stays whole, so only the surroundings of exact pieces are
    compared with the notice.
    """

    def __init__(self, notices: dict[str, str]):
        self.notices, self.patterns, pieces = list(notices.items()), [], {}
        for k, notice in enumerate(notices):
            errors = len(notice) // PER_ERROR
            self.patterns.append((errors, regex.compile(rf"(?<= )(?:{regex.escape(notice)}){{e<={errors}}}(?= )", regex.BESTMATCH)))
            cuts = [round(i * len(notice) / (errors + 1)) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((k, a))
        self.seeds = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()
        self.verify = lru_cache(1 << 14)(self._verify)

    def _verify(self, k: int, around: str) -> tuple[int, int, int] | None:
        """Where in the characters ``around`` a piece notice ``k`` stands with the fewest errors."""
        m = self.patterns[k][1].search(around)
        return m and (m.start(), m.end(), sum(m.fuzzy_counts))

    def places(self, words: str) -> list[dict]:
        """All places of notices in spaced words; of overlapping ones of the same notice the one with the fewest errors."""
        found = set()
        for end, (length, notices) in self.seeds.iter(words):
            for k, offset in notices:
                errors, start = self.patterns[k][0], end + 1 - length - offset
                low = max(0, start - errors - 1)
                m = self.verify(k, words[low : start + len(self.notices[k][0]) + errors + 1])
                if m:
                    found.add((k, m[2], low + m[0], low + m[1]))
        taken, covered = [], {}
        for k, errors, a, b in sorted(found):
            if covered.setdefault(k, set()).isdisjoint(range(a, b)):
                covered[k].update(range(a, b))
                taken.append((a, b, k, errors))
        out, at, word = [], 0, -1
        for a, b, k, errors in sorted(taken):
            word, at = word + words.count(" ", at, a), a
            notice, label = self.notices[k]
            out.append({"notice": notice, "label": label, "first_word": word, "last_word": word + words.count(" ", a, b), "errors": errors, "text": words[a:b]})
        return out


def find(text: Column, notices: dict[str, str] = NOTICES) -> Column:
    """Return (n_words, places) for a whole text.

    ``places`` has for each place of a notice its label, the first and last word
    (from 0), the number of errors (characters added, left out or replaced) and
    the words as they stand. Notices begin and end at words. Case and
    punctuation don't matter. Null and empty texts have no words. A notice of
    fewer than ``PER_ERROR`` characters must stand exactly.
    """

    @arrow_udf("struct<n_words: long, places: array<struct<notice: string, label: string, first_word: long, last_word: long, errors: long, text: string>>>")
    def of(texts: pa.Array) -> pa.Array:
        search = _search(tuple(notices.items()))
        counts, places = [], []
        for one in texts:
            words = spaced_words(one.as_py())
            counts.append(words.count(" ") - 1)
            places.append(search.places(words))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(places, PLACES)], ["n_words", "places"])

    return of(text)


@lru_cache(8)
def _search(notices: tuple[tuple[str, str], ...]) -> Search:
    return Search(dict(notices))
