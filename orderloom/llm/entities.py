"""PII patterns detected by ``surrogates``, and lookup data for generating replacement values."""

from typing import NamedTuple

# Cased letters and digits. An entity must not be directly preceded or followed by one of these.
ALNUM_CHARS = r"\p{LC}\p{Nd}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_HEX_GROUP = rf"{_HEX}{{1,4}}"
_KEY_PREFIX = r"(?:AKIA|gh[opsu]_|xox[abps]-|[sp]k[-_](?:live_|test_)?)"


class EntityKind(NamedTuple):
    """Detection pattern for an entity type, and the parts of a match that a surrogate preserves.

    ``layout`` matches formatting characters such as separators. Once those are stripped, ``head``
    and ``tail`` match the prefix and suffix that indicate the type without identifying the owner.
    """

    name: str
    pattern: str
    layout: str = ""
    head: str = ""
    tail: str = ""


# If several kinds match at the same position, the first one listed takes precedence.
ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"[{ALNUM_CHARS}][{ALNUM_CHARS}._%+-]{{0,63}}+@(?:[{ALNUM_CHARS}-]{{1,63}}\.){{1,8}}\p{{LC}}{{2,24}}",
        tail=r"\.[^.]+",
    ),
    EntityKind(
        "access_key",
        rf"{_KEY_PREFIX}(?=[A-Za-z-]*\d|[A-Z]{{16}})[\w-]{{16,256}}",
        head=_KEY_PREFIX,
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        layout=" ",
        head="..",
    ),
    EntityKind(
        "card",
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
        layout="[ -]",
        head=".",
    ),
    EntityKind("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityKind("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityKind(
        "ipv6",
        rf"{_HEX_GROUP}(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{1,5}}:(?::{_HEX_GROUP}){{1,5}})",
    ),
    EntityKind("mac", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"),
    EntityKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}",
        layout="[ ().-]",
        head=r"(?:\+(?:[17]|\d\d))?",
    ),
)

# Surrogates for family names preserve gender-specific suffixes.
FAMILY_NAME = EntityKind(
    "family_name",
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?",
    tail="(?:[ое]ва?|ина?|ск(?:ий|ая)|[οηα]ς|ου|sk[ia]|ov[aá]?)?",
)

# A value is treated as a secret if it is assigned to one of these names.
_SECRET_NAMES = "token|secret|password|passwd|api[_-]?key|access[_-]?key|secret[_-]?key"
SECRET_PATTERN = (
    rf"""(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)"""
    r"""(?:(?<=["'])|(?=\S{0,255}\d))\p{Alnum}[\w/+.!#$%&*@-]{6,254}\p{Alnum}"""
)

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Ana Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena Elizabeth "
        "Emily Emma Fatima Francesca Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia "
        "Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie "
        "Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula Yuki"
    ),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David "
        "Diego Edward François Giovanni Hans Henry Hiroshi Jacques James Javier John José Joseph Juan "
        "Jürgen Kevin Klaus Luis Lukas Marco Matthew Michael Miguel Mohammed Nicolas Oliver Pablo "
        "Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Αναστασία Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Monsieur Madame Sra Señor Señora"

# Pairs of (character class, replacement alphabet). The first matching class is used.
ALPHABETS = (
    (r"\p{Nd}", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áàäéèêíïóöúü"),
    ("[аеёиоуыэюя]", "аеиоуыя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArmenian}", "աբգդեզիլկմնոսվտր"),
    (r"\p{IsGeorgian}", "აბგდევზილკმნოსტრ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
