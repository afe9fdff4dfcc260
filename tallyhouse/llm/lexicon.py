"""Weighted lexicons and term matching in obfuscated text."""

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import regex

from tallyhouse.llm.tasks import ChunkFunction

# Maps Cyrillic, Greek and rare Latin homoglyphs to the ASCII letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авеіјкмнорсѕтухһԁԛԝ", "abeijkmhopcstyxhdqw")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
    **dict(zip("ıɑɡ", "iag")),
}
# Uppercase Greek letters that resemble a Latin letter their lowercase forms do not.
_GREEK_CAPITALS = str.maketrans("ΖΗΜΝΥ", "ZHMNY")
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TRANSLATION = str.maketrans("0123456789@$!", "oizeasgtbgasi")

_HOMOGLYPH_TRANSLATION = str.maketrans(_HOMOGLYPHS)
_HOMOGLYPH_RUN = re.compile(f"[{''.join(_HOMOGLYPHS)}]+")
_LEETSPEAK_RUN = re.compile(r"[0-9@$!]+")
_CLOSING_PUNCTUATION = re.compile(r"(?:[!@]|\${3}).*")
_SYMBOL_BEFORE_WORD = re.compile(r"[@$!](?=\w)")
_LATIN_LETTER = re.compile("[A-Za-z]")
# Invisible characters, and script-neutral combining marks that do not compose into a letter, such as a strikethrough.
_IGNORABLE_CHARS = regex.compile(r"[\p{Format}\p{Script=Inherited}]+")
_WORD = regex.compile(r"[\p{L}\p{N}\p{M}]+")


def fold(text: str) -> str:
    """Normalise text to canonical words separated by single spaces.

    Folds case, compatibility forms, decorative marks, homoglyphs and leetspeak within words; accented letters are
    preserved. Since "1" can represent either "i" or "l", both letters are folded to "i".
    """
    text = _LEETSPEAK_RUN.sub(
        _decode_leetspeak, text.lower() if text.isascii() else _normalise_letters(text)
    )
    return " ".join(_WORD.findall(text.replace("l", "i")))


def _normalise_letters(text: str) -> str:
    """Case-fold text, strip decorative marks and replace homoglyphs with Latin letters."""

    # Greek words must fold case-insensitively, so only translate capitals in words that also contain Latin letters.
    def replace_greek_capitals(match: regex.Match) -> str:
        return (
            match[0].translate(_GREEK_CAPITALS)
            if _LATIN_LETTER.search(match[0])
            else match[0]
        )

    text = unicodedata.normalize("NFKC", text)
    if any(chr(code_point) in text for code_point in _GREEK_CAPITALS):
        text = _WORD.sub(replace_greek_capitals, text)
    return _HOMOGLYPH_RUN.sub(
        lambda run: run[0].translate(_HOMOGLYPH_TRANSLATION),
        _IGNORABLE_CHARS.sub("", text.casefold()),
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter. Standalone numbers and trailing punctuation are not decoded."""
    if run.string[run.end() : run.end() + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TRANSLATION)
    if run.string[run.start() - 1 : run.start()].isalpha():
        return _CLOSING_PUNCTUATION.sub(" ", run[0]).translate(_LEETSPEAK_TRANSLATION)
    return run[0]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of phrases within which matches are ignored.

    A term is a word, a phrase, or a prefix such as ``idiot*``, which matches all longer words that start with it.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def matcher(self) -> ChunkFunction:
        """Build a function that returns each text's word count, term occurrences and total weight.

        One Aho-Corasick automaton finds all terms and exceptions in a single pass, regardless of lexicon size.
        If several terms normalise to the same key, the last one is used. A symbol before a letter may be leetspeak
        or punctuation with a missing space, so each term gets its maximum count across both interpretations.
        """
        automaton = ahocorasick.Automaton()
        for entry, term in [
            *zip(self.weights, self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if folded := fold(entry):
                key = f" {folded}" if entry.endswith("*") else f" {folded} "
                automaton.add_word(key, (len(key), term))
        automaton.make_automaton()

        def count_terms(normalised: str) -> Counter[str]:
            padded = f" {normalised} "
            hits = []
            exception_mask = bytearray(len(normalised) + 2)
            for last, (length, term) in (
                automaton.iter(padded) if len(automaton) else ()
            ):
                first = last - length + 1
                if term is None:
                    exception_mask[first + 1 : last] = b"\1" * (length - 2)
                elif padded[last] == " " or padded[last + 1] != " ":
                    hits.append((first + 1, max(last, first + 2), term))
            return Counter(
                term for start, end, term in hits if not all(exception_mask[start:end])
            )

        def score_text(text: str) -> tuple[int, list[str], float]:
            normalised = fold(text)
            spaced_text = _SYMBOL_BEFORE_WORD.sub(" ", text)
            term_counts = count_terms(normalised)
            if spaced_text != text:
                term_counts |= count_terms(fold(spaced_text))
            terms = list(term_counts.elements())
            return (
                normalised.count(" ") + bool(normalised),
                terms,
                float(sum(self.weights[term] for term in terms)),
            )

        return lambda texts: [score_text(text) for text in texts]


# Toxic English terms by weight. In a short text, one threat or obscenity, or two insults, reach the usual threshold.
_TOXIC_TERMS_BY_WEIGHT = {
    2.0: "asshole, assholes, bitch, bitches, cunt, dickhead, fuck you, go to hell, hope you die, i will kill you, "
    "kill yourself, motherfuck*, piece of shit",
    0.9: "bastard, bastards, cretin, dumbass, fuck, fuck*, idiot, idiot*, imbecile, loser, losers, moron, moron*, "
    "scum, scumbag, shut up",
    0.7: "clown, disgusting, dumb, jerk, pathetic, stupid, trash, vermin, worthless",
}
# Benign phrases that contain the terms above.
_ALLOWED_PHRASES = (
    "bastard sword, clean and jerk, clown fish, circus clown, dumb luck, dumb terminal, jerk chicken, knee jerk, "
    "pathetic fallacy, pond scum, soap scum, take out the trash, trash bag, trash can, trash collection, "
    "vermin control, winners and losers"
)
ENGLISH_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _TOXIC_TERMS_BY_WEIGHT.items()
        for term in terms.split(", ")
    },
    tuple(_ALLOWED_PHRASES.split(", ")),
)
