"""The Porter stemmer, as originally published in M. F. Porter, "An algorithm for suffix stripping", 1980."""

# Suffix tables for steps 1a, 2, 3 and 4, in the same order as the paper.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_LAST_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Digits are treated as consonants."""
    word = _strip_verb_suffix(_replace_suffix(word, _PLURALS, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, 1)
    word = _replace_suffix(word, _DERIVED_SUFFIXES, 1)
    word = _replace_suffix(word, _LAST_SUFFIXES, 2)
    if word.endswith("e") and _measure(word[:-1]) > (
        1 if _ends_with_cvc(word[:-1]) else 0
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _cv_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``; y is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _cv_pattern(stem).count("vc")


def _ends_with_cvc(stem: str) -> bool:
    return _cv_pattern(stem).endswith("cvc") and stem[-1] not in "wxy"


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least ``min_measure``."""
    if not word.endswith(tuple(replacements)):
        return word
    suffix = max(filter(word.endswith, replacements), key=len)
    stem = word.removesuffix(suffix)
    if _measure(stem) < min_measure or (
        suffix == "ion" and not stem.endswith(("s", "t"))
    ):
        return word
    return stem + replacements[suffix]


def _strip_verb_suffix(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if stem == word or "v" not in _cv_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(stem[-1] * 2) and _cv_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _measure(stem) == 1 and _ends_with_cvc(stem) else stem
