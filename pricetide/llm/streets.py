"""Patterns for English, German, French and Spanish street addresses.

The house number and proper nouns identify an address. The street type and particles such as
"de la" do not, and are preserved when the address is replaced.
"""

import re

# Street types by language. The German suffixes attach directly to the street name.
ENGLISH_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace"
GERMAN_TYPES = "Allee|Gasse|Straße|Strasse|Str"
GERMAN_ENDINGS = GERMAN_TYPES.lower()
FRENCH_TYPES = "[Aa]llée|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Ii]mpasse|[Qq]uai|[Rr]ue"
SPANISH_TYPES = "[Aa]venida|[Cc]alle|[Pp]aseo"
TYPES = "|".join(
    [ENGLISH_TYPES, GERMAN_TYPES, GERMAN_ENDINGS, FRENCH_TYPES, SPANISH_TYPES]
)

CAPITAL = "[A-ZÀ-ÖØ-Þ]"
SMALL = "[a-zß-öø-ÿ]"
WORD = f"{CAPITAL}{SMALL}{{1,30}}"
NAME = f"{WORD}(?:[ -]{WORD}){{0,2}}"
PARTICLE = "(?:de l['’]|d['’]|(?:de las?|de los|del|des|de|du) )?"
NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
LEADING_NUMBER = f"(?<![0-9][.,:])(?<!\\b[Ii]n )(?<!\\b[Ss]ince ){NUMBER}"
GERMAN_STREET = rf"(?:{WORD}-){{0,2}}{WORD}(?:{GERMAN_ENDINGS}|[ -](?:{GERMAN_TYPES}))"

ADDRESS = "|".join(
    [
        f"{LEADING_NUMBER} {NAME} (?:{ENGLISH_TYPES})",
        rf"{GERMAN_STREET}(?:(?<=tr)\.)? {NUMBER}",
        f"{LEADING_NUMBER},? (?:{FRENCH_TYPES}) {PARTICLE}{NAME}",
        f"(?:{SPANISH_TYPES}) {PARTICLE}{NAME},? {NUMBER}",
    ]
)
# In every address, the house number is within a few words of the street type.
PREFILTER_PATTERN = rf"[0-9][A-Za-z]?,? (?:[^ ]+ ){{0,3}}(?:{TYPES})\b|(?:{TYPES})\.? (?:[^ ]+ ){{0,5}}[1-9]"
IDENTIFYING_PART = re.compile(
    rf"[0-9]+|(?!(?:{TYPES})\b){CAPITAL}{SMALL}+?(?=(?:{GERMAN_ENDINGS})?\b)"
)


def extract_identifying_parts(address: str) -> str:
    """Return the house number and proper nouns, lowercased and in their original order."""
    return " ".join(IDENTIFYING_PART.findall(address)).lower()


def replace_identifying_parts(address: str, new_parts: str) -> str:
    """Substitute ``new_parts``, in ``extract_identifying_parts`` format, into the address."""
    replacements = iter(new_parts.split())
    return IDENTIFYING_PART.sub(lambda _: next(replacements).capitalize(), address)
