"""Rule-based person name detection and gender inference, using context and word shape.

A sequence of capitalised words is a name if it follows a title, contains a known given name, ends in a surname suffix,
is next to a context cue for a person, or is listed with another name. Once a word is detected as part of a name, its
other mentions in the text are matched too.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import regex

# Common given names by script and gender. A surrogate comes from the same list as the name that it replaces.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Isabel Jane "
    "Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sofia Susan Ursula",
    (
        "Latin",
        "male",
    ): "Antonio Bob Carlos Charles Daniel David Diego Felix François Hans Jacques James Javier John "
    "José Joseph Juan Klaus Lukas Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
NAME_LIST_BY_NAME = {
    name: names
    for names in (text.lower().split() for text in GIVEN_NAMES.values())
    for name in names
}
# Honorifics by the gender they indicate. Chinese titles follow the name; the others precede it.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra г-жа госпожа κυρία",
    "male": "Herr Monsieur Mr Señor Sr г-н господин κύριος",
    "": "Dr Prof",
}
HAN_TITLES = {"female": "女士 小姐 夫人", "male": "先生", "": "教授 博士 医生 老师"}
# The most common Chinese surnames.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭"
# Particles that can precede a surname in Dutch, German and the Romance languages.
SURNAME_PARTICLES = (
    "da",
    "de la",
    "de",
    "del",
    "di",
    "du",
    "van den",
    "van der",
    "van",
    "von",
)
# Suffixes of Russian and Greek surnames and patronymics, by the gender they indicate.
SURNAME_SUFFIXES = {
    "female": "[оеё]ва|ина|[сц]кая|[ое]вна|πούλου|[ίά]δου|άκη",
    "male": "[оеё]в|ин|[сц]кий|[ое]вич|πουλος|[ίά]δης|άκης",
    "": "енко|[ую]к|ίου",
}
# Context cues that appear immediately before or after a person's name.
CUES_BEFORE = (
    "said|says|told|asked|met|thanked|married|named|dear|regards,|sincerely,|signed,?|(?:name|author|contact)(?::| is)"
    "|(?:written|signed|reviewed) by|according to|(?:spoke|talked|wrote) (?:to|with)"
    "|(?:colleague|friend|neighbour|wife|husband|daughter|son|patient|officer|director|nurse|coach),?"
    "|sagte|traf|selon|dijo|según|сказала?|встретила?|зовут|είπε|συνάντησε"
)
CUES_AFTER = (
    "said|says|told|asked|met|wrote|replied|explained|smiled|died|was born|lives|works|who|whose|née|aged"
    "|sagte|schrieb|traf|a dit|a écrit|dijo|escribió|сказала?|написала?|встретила?|είπε|έγραψε|συνάντησε"
)
# Words that are capitalised only because they start a sentence.
SENTENCE_STARTERS = (
    "A After And As At But Dear Hello Hi However If In Later Meanwhile My Our Regards So Thanks That The Then This "
    "Today When Yes Yesterday Dann Das Der Die Gestern Hier La Le Les Ayer El Los "
    "Вчера Затем Когда Но Однако Потом Сегодня Это Αλλά Μετά Όταν Σήμερα Χθες"
)
# Words that mark a candidate as an organisation or a location, even if it contains a person's name.
INSTITUTION_WORDS = (
    "Agency Airport Association Bank Bridge Center Centre City College Company Corporation Council Court Department "
    "Foundation GmbH Group Hospital Hotel House Inc Institute Library License Ltd Ministry Museum Office Party Police "
    "Prize School Society States Station Times Union University"
)

_MAX_NAME_WORDS = 3
_TITLE_TO_GENDER = {
    word: gender
    for gender, text in (*TITLES.items(), *HAN_TITLES.items())
    for word in text.split()
}
_OPENERS, _INSTITUTION_WORDS = (
    frozenset(words.lower().split()) for words in (SENTENCE_STARTERS, INSTITUTION_WORDS)
)
_TITLE, _HAN_TITLE = (
    "|".join(" ".join(table.values()).split()) for table in (TITLES, HAN_TITLES)
)
_CAPITALIZED_WORD_PATTERN = r"\b\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
_NAME_SEPARATOR_PATTERN = (
    rf" (?:\p{{Lu}}\.[ -]?){{0,3}}(?:(?:{'|'.join(SURNAME_PARTICLES)}) )?"
)
_NAME_TOKEN_PATTERN = (
    rf"(?!(?:{_TITLE})\b)(?P<word>{_CAPITALIZED_WORD_PATTERN})(?<!\b.)"
)
_NAME_CANDIDATE_PATTERN = rf"\b(?:(?P<title>{_TITLE})\.?{_NAME_SEPARATOR_PATTERN})*{_NAME_TOKEN_PATTERN}(?:{_NAME_SEPARATOR_PATTERN}{_NAME_TOKEN_PATTERN})*"
_HAN_NAME_PATTERN = rf"([{HAN_SURNAMES}]\p{{Han}}{{0,2}}?)({_HAN_TITLE})"
_LIST_SEPARATOR_PATTERN = r",? (?:and|or|und|et|y|и|και) |, "

# Prefilter that matches every text containing a name.
NAME_PREFILTER_PATTERN = rf"(?:\p{{Lu}}[\pL\pM]+,?|(?:{_TITLE})\.?){_NAME_SEPARATOR_PATTERN}\p{{Lu}}|{_HAN_TITLE}"


class NameWord(NamedTuple):
    """The label of a word in a name, with the person's gender where it is known and relevant.

    ``kind`` is ``given_name`` for a built-in given name, ``first_name`` for any other given name, ``han_name`` for a
    whole Chinese name, and ``name`` otherwise.
    """

    kind: str
    gender: str = ""


@dataclass(frozen=True)
class NameFinder:
    """Detects person names. ``genders`` adds to the built-in given names and is keyed by normalised spelling."""

    genders: Mapping[str, str] = field(default_factory=dict)

    def find(self, text: str) -> Iterator[tuple[int, int, str, NameWord]]:
        """Yield the start, end, normalised form and label of each name word, excluding titles, initials and particles.

        Outside a detected name, a sentence-initial word is skipped if it also appears in lowercase in the text.
        """
        labels: dict[str, NameWord] = {}
        lowercase_words = _LowerCaseWords(text)
        name_word_starts = set()
        for words, starts, title_gender in self._people(text, lowercase_words):
            name_word_starts.update(starts)
            for index, word in enumerate(words):
                if word in NAME_LIST_BY_NAME:
                    labels[word] = NameWord("given_name")
                elif word in self.genders or (index == 0 and len(words) > 1):
                    inferred_gender = (
                        labels.get(word, NameWord("")).gender
                        or title_gender
                        or _infer_gender_from_suffix(word, words[-1])
                    )
                    labels[word] = NameWord(
                        "first_name", self.genders.get(word) or inferred_gender
                    )
                else:
                    labels.setdefault(word, NameWord("name"))
        for match in regex.finditer(_CAPITALIZED_WORD_PATTERN, text) if labels else ():
            word = plain_spelling(match[0])
            start = match.start()
            if word in labels and (
                start in name_word_starts
                or not _is_sentence_start(text, start)
                or word not in lowercase_words
            ):
                yield *match.span(), word, labels[word]
        yield from _find_han_names(text)

    def _people(
        self, text: str, lowercase_words: _LowerCaseWords
    ) -> Iterator[tuple[list[str], list[int], str]]:
        """Yield each name's words (given name first), their start offsets, and the gender its titles indicate."""
        candidates = [
            _NameCandidate.of(match, lowercase_words)
            for match in regex.finditer(_NAME_CANDIDATE_PATTERN, text)
        ]
        is_person = [
            candidate.has_name_shape()
            and (self._known_places(candidate) or candidate.is_marked(text))
            for candidate in candidates
        ]
        indices = range(len(candidates))
        for current, adjacent in (*pairwise(indices), *pairwise(reversed(indices))):
            if is_person[current] and candidates[adjacent].has_name_shape():
                first = candidates[min(current, adjacent)]
                second = candidates[max(current, adjacent)]
                is_person[adjacent] = is_person[adjacent] or regex.fullmatch(
                    _LIST_SEPARATOR_PATTERN, text[first.end : second.start]
                )

        for index, candidate in enumerate(candidates):
            if candidate.titles or is_person[index]:
                gender = max(
                    (_TITLE_TO_GENDER[title] for title in candidate.titles), default=""
                )
                yield candidate.words[:_MAX_NAME_WORDS], candidate.starts[
                    :_MAX_NAME_WORDS
                ], gender
            elif not candidate.is_shouted and _INSTITUTION_WORDS.isdisjoint(
                candidate.words
            ):
                # In a list without delimiters, one candidate can span several names.
                for i in self._known_places(candidate):
                    yield candidate.words[i : i + _MAX_NAME_WORDS], candidate.starts[
                        i : i + _MAX_NAME_WORDS
                    ], ""
            if index and self._is_inverted(
                candidates[index - 1], candidate, text, lowercase_words
            ):
                yield candidate.words + candidates[
                    index - 1
                ].words, candidate.starts + candidates[index - 1].starts, ""

    def _is_known(self, word: str) -> bool:
        return word in NAME_LIST_BY_NAME or word in self.genders

    def _known_places(self, candidate: _NameCandidate) -> list[int]:
        """Return the indices of known given names that are followed by a different word."""
        return [
            i
            for i, (word, next_word) in enumerate(pairwise(candidate.words))
            if self._is_known(word) and word != next_word
        ]

    def _is_inverted(
        self,
        surname: _NameCandidate,
        given_name: _NameCandidate,
        text: str,
        lowercase_words: _LowerCaseWords,
    ) -> bool:
        """Check whether two candidates form an entry like ``Birch, John`` that no lowercase word follows."""
        if len(surname.words + given_name.words) > 2 or not self._is_known(
            given_name.words[0]
        ):
            return False
        is_standalone = text[
            surname.end : given_name.start
        ] == ", " and not regex.match(r" \p{Ll}", text, pos=given_name.end)
        return (
            is_standalone
            and surname.words[0] not in _OPENERS
            and surname.words[0] not in lowercase_words
        )


class _LowerCaseWords:
    """The set of words that appear in lowercase in a text, computed lazily on first lookup."""

    def __init__(self, text: str) -> None:
        self._text, self._words = text, None

    def __contains__(self, word: str) -> bool:
        if self._words is None:
            matches = set(
                regex.findall(
                    r"(?<![\w.@/-])\p{Ll}[\p{L}\p{M}]*+(?![@_]|\.\w)", self._text
                )
            )
            self._words = set(map(plain_spelling, matches))
        return word in self._words


class _NameCandidate(NamedTuple):
    """A sequence of capitalised words in normalised form, with any preceding titles."""

    titles: list[str]
    words: list[str]
    starts: list[int]
    start: int
    end: int
    is_shouted: bool

    @classmethod
    def of(cls, match: regex.Match, lowercase_words: _LowerCaseWords) -> _NameCandidate:
        titles = match.captures("title")
        starts = match.starts("word")
        start = match.start()
        words = [plain_spelling(word) for word in match.captures("word")]
        if len(words) > 1 and not titles and _is_sentence_start(match.string, start):
            if words[0] in _OPENERS or (len(words) > 2 and words[0] in lowercase_words):
                words, starts, start = words[1:], starts[1:], starts[1]
        return cls(titles, words, starts, start, match.end(), match[0].isupper())

    def has_name_shape(self) -> bool:
        is_short = 2 <= len(set(self.words)) == len(self.words) <= _MAX_NAME_WORDS
        return bool(self.titles) or (
            is_short and _INSTITUTION_WORDS.isdisjoint(self.words)
        )

    def is_marked(self, text: str) -> bool:
        """Check whether a title, a surname suffix or an adjacent context cue indicates a person."""
        return bool(
            self.titles
            or regex.search(
                f"..(?:{'|'.join(SURNAME_SUFFIXES.values())})$", self.words[-1]
            )
            or regex.match(rf"(?i)(?<=\b(?:{CUES_BEFORE})\s)", text, pos=self.start)
            or regex.match(rf",? (?:{CUES_AFTER})\b", text, pos=self.end)
        )


def plain_spelling(word: str) -> str:
    """Normalise a name to lowercase NFC. ß is folded to ss because its uppercase form is SS."""
    return (
        unicodedata.normalize("NFC", word).replace("İ", "I").lower().replace("ß", "ss")
    )


def detect_script(word: str) -> str:
    """Return the script of the word's first character: ``Cyrillic``, ``Greek``, or ``Latin`` by default."""
    return next(
        (
            script
            for script in ("Cyrillic", "Greek")
            if regex.match(rf"\p{{{script}}}", word)
        ),
        "Latin",
    )


def _is_sentence_start(text: str, start: int) -> bool:
    return text[max(start - 4, 0) : start].rstrip(" \"'“«(")[-1:] in (
        "",
        ".",
        "!",
        "?",
        ":",
        "\n",
    )


def _infer_gender_from_suffix(given_name: str, surname: str) -> str:
    for gender in ("female", "male"):
        if regex.search(f"(?:{SURNAME_SUFFIXES[gender]})$", surname):
            return gender
    return (
        "female"
        if given_name[-1] in "aаяαάηήω"
        else "" if detect_script(given_name) == "Latin" else "male"
    )


def _find_han_names(text: str) -> Iterator[tuple[int, int, str, NameWord]]:
    """Yield Chinese names followed by a title, plus the other mentions of those that include a given name."""
    genders: dict[str, str] = {}
    for match in regex.finditer(_HAN_NAME_PATTERN, text):
        genders[match[1]] = genders.get(match[1]) or _TITLE_TO_GENDER[match[2]]
        if len(match[1]) == 1:
            yield *match.span(1), match[1], NameWord("han_name")
    full_names = [name for name in genders if len(name) > 1]
    for match in (
        regex.finditer(r"\L<names>", text, names=full_names) if full_names else ()
    ):
        yield *match.span(), match[0], NameWord("han_name", genders[match[0]])
