"""Reference data for detecting and replacing personal names in the supported scripts."""

import unicodedata

# Common given names that are not also everyday words, keyed by kind and script.
GIVEN_NAMES = {
    (
        "female_name",
        "LATIN",
    ): """
        aisha alice amanda anna barbara camille carmen catherine charlotte claudia elena elizabeth
        emily emma fatima hannah helen isabel jane jennifer jessica julia karen laura linda lisa
        lucía margaret maria maría marie mary monika olivia patricia petra sarah sofia sophie susan
        """.split(),
    (
        "male_name",
        "LATIN",
    ): """
        ahmed alexander andrew anthony antonio carlos charles christopher daniel david edward
        françois george hans henry jacques james javier john josé joseph juan jürgen klaus luis
        matthew michael miguel mohammed paul peter pierre richard robert stefan steven thomas
        william wolfgang
        """.split(),
    (
        "female_name",
        "CYRILLIC",
    ): "анна екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "male_name",
        "CYRILLIC",
    ): "александр алексей андрей дмитрий иван михаил павел сергей".split(),
    ("female_name", "GREEK"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    ("male_name", "GREEK"): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}
KIND_OF_GIVEN_NAME = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names
}

# Maps each honorific to the kind of name that follows it.
TITLES = {
    **dict.fromkeys(
        "mrs ms miss frau mme madame sra señora госпожа κυρία".split(), "female_name"
    ),
    **dict.fromkeys("mr sir herr monsieur señor господин κύριος".split(), "male_name"),
    **dict.fromkeys("dr prof".split(), "surname"),
}

# Stop words that end a name in headlines and uppercase text, where they are also capitalized.
CONNECTIVES = frozenset("""
    about after against an and are as at before between but by for from had has have in into is nor
    not of on or over said says that the to under versus via vs was were when where which while who
    with without
    aus bei für gegen mit oder und  avec chez contre dans et ou pour  con contra para por
    без для или на не об от по со  από για και με σε
    """.split())

# Connectives and titles that are also surnames. LEADING_SURNAMES count as surnames after a title;
# CLOSING_SURNAMES count when they are the last capitalized word and follow a title or given name.
LEADING_SURNAMES = frozenset("an bei ou to".split())
CLOSING_SURNAMES = LEADING_SURNAMES | set(
    "con frau herr in nor on or over para pour via".split()
)

# Consonants and vowels used to generate surrogate names.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρστφ", "αειου"),
}

# Common name suffixes. Cyrillic and Greek surname suffixes also indicate gender.
NAME_SUFFIXES = {
    ("female_name", "LATIN"): ["na", "lia", "tte"],
    ("male_name", "LATIN"): ["do", "rik", "mund"],
    ("surname", "LATIN"): ["son", "ner", "ton", "rez"],
    ("female_name", "CYRILLIC"): ["на", "рия"],
    ("male_name", "CYRILLIC"): ["мир", "слав"],
    ("surname", "CYRILLIC"): ["нов", "нова", "лин", "лина", "ский", "ская", "нко"],
    ("female_name", "GREEK"): ["νία", "ρίνη"],
    ("male_name", "GREEK"): ["νός", "λής"],
    ("surname", "GREEK"): ["λος", "λου", "κης", "κη", "τας", "τα"],
}
NAME_KINDS = {kind for kind, _ in NAME_SUFFIXES}


def get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
