"""Training examples for PII detection, built by injecting synthetic entities into corpus passages.

No real personal data is needed. The passages show the model what the corpus looks like without
entities. Hard negatives in the same formats, injected without a context cue, stop it from labelling
every capitalized word or number.
"""

from collections.abc import Callable, Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from flightlake.llm.skip_chain import Span

# Templates that introduce each kind of entity, in English, German, French and Spanish.
CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
        ),
        *(
            "Name: {}",
            "Author: {}",
            "signed by {}",
            "Regards, {}",
            "Sincerely, {}",
            "Herr {}",
        ),
        *(
            "Frau {}",
            "ich heiße {}",
            "Monsieur {}",
            "Madame {}",
            "Señor {}",
            "me llamo {}",
        ),
    ),
    "secret": (
        *(
            "password={}",
            "password: {}",
            "my password is {}",
            'token = "{}"',
            "token={}",
        ),
        *("api_key={}", 'api_key = "{}"', "secret: {}", 'secret = "{}"', "Bearer {}"),
        *("Passwort: {}", "mot de passe: {}", "contraseña: {}"),
    ),
    "account": (
        *(
            "SSN {}",
            "SSN: {}",
            "social security number {}",
            "passport {}",
            "account number {}",
        ),
        *("IBAN {}", "IBAN: {}", "Kontonummer {}", "passeport {}", "DNI {}"),
    ),
    "local_phone": (
        *("call me at {}", "phone: {}", "phone {}", "Tel. {}", "mobile {}", "fax {}"),
        *("Telefon {}", "téléphone {}", "teléfono {}"),
    ),
    "address": ("{}", "lives at {}", "Address: {}", "ship to {}"),
}
# Neutral contexts in which values of the same formats appear when they are not PII.
NEGATIVE_TEMPLATES = (
    *("{}",) * 8,
    *(
        "in {}",
        "by {}",
        "at {}",
        "it is {}",
        "the {}",
        "({})",
        '"{}"',
        "{},",
        "{}.",
        ". {}",
    ),
    *(
        "Note: {}",
        "version {}",
        "page number {}",
        "commit {}",
        "size={}",
        'title = "{}"',
    ),
)
# Cue fragments that do not indicate an entity on their own.
PARTIAL_CUE_TEMPLATES = (
    "my {}",
    "my old {}",
    "my town is {}",
    "ich {}",
    "ich mag {}",
    "me {}",
    "me gusta {}",
)
STREET_WORDS = ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")
# Well-known API key prefixes; keys that start with these need no context cue.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_live_", "xoxb-", "AIza")

_FILLER = "the of and to a in is that it was for on with as by at from this be are or not".split()


def generate_synthetic_example(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Inject entities, repeat mentions and hard negatives; return the text and entity spans."""
    rng = Random(seed)
    # Drop long words containing digits: they may be real secrets, and would be labelled negative.
    words = [
        word
        for word in passage.split()
        if len(word) < 12 or not set(word) & set(digits)
    ]
    segments = [("{}", word, None) for word in words or rng.choices(_FILLER, k=30)]

    def inject(templates: Sequence[str], value: str, kind: str | None) -> None:
        template = rng.choice(templates)
        if rng.random() < 0.06:
            template, value = template.upper(), value.upper()
        position = rng.randint(0, len(segments))
        segments[position:position] = [(template, value, kind)]

    for is_entity in (True, True, False, False, False):
        kind = rng.choice([*_VALUE_GENERATORS, "name", "name", "secret"])
        if kind == "address" and not is_entity:
            kind = "name"
        value, label = _VALUE_GENERATORS[kind](rng), kind if is_entity else None
        inject(CUE_TEMPLATES[kind] if is_entity else NEGATIVE_TEMPLATES, value, label)
        for _ in range(rng.choice([0, 0, 0, 1, 2, 6])):
            mention = rng.choice([value, *value.split()]) if kind == "name" else value
            inject(NEGATIVE_TEMPLATES, mention, label)
    inject(
        NEGATIVE_TEMPLATES,
        _fill_pattern(rng, rng.choice(["#", "##", "###", "####", "####-##-##"])),
        None,
    )
    if rng.random() < 0.1:
        inject(PARTIAL_CUE_TEMPLATES, _generate_name(rng), None)
    if rng.random() < 0.05:
        inject(
            NEGATIVE_TEMPLATES,
            f"{rng.choice(['The', 'the'])} {rng.choice(STREET_WORDS)}",
            None,
        )
    if rng.random() < 0.15:
        inject(NEGATIVE_TEMPLATES, _generate_api_key(rng), "secret")

    text, spans = "", []
    for template, value, kind in segments:
        start = len(text) + template.index("{}")
        text += template.format(value) + " "
        if kind:
            spans.append((kind, start, start + len(value)))
    return text, spans


def _fill_pattern(rng: Random, pattern: str) -> str:
    """Fill ``pattern`` with a random digit for each ``#`` and uppercase letter for each ``?``."""
    return "".join(
        rng.choice({"#": digits, "?": ascii_uppercase}.get(c, c)) for c in pattern
    )


def _generate_word(rng: Random) -> str:
    letters = ("bcdfghjklmnprstvwz", "aaeeiioouuéü")
    return "".join(rng.choice(letters[i % 2]) for i in range(rng.randint(3, 10)))


def _generate_name(rng: Random) -> str:
    return " ".join(
        _generate_word(rng).capitalize() for _ in range(rng.choice([1, 2, 2]))
    )


def _generate_secret(rng: Random) -> str:
    if rng.random() < 0.3:
        return _generate_word(rng) + _fill_pattern(
            rng, rng.choice(["", "#", "##", "?##", "_####", "$#?"])
        )
    alphabet = rng.choice([digits + "abcdef", digits + ascii_letters])
    return "".join(rng.choices(alphabet, k=rng.randint(10, 48)))


def _generate_api_key(rng: Random) -> str:
    prefix = rng.choice(KEY_PREFIXES)
    alphabet, length = (
        (ascii_uppercase, 16) if prefix.isupper() else (ascii_letters + digits, 32)
    )
    return prefix + "".join(rng.choices(alphabet + digits * rng.randrange(2), k=length))


def _generate_account(rng: Random) -> str:
    return _fill_pattern(
        rng, rng.choice(["###-##-####", "?########", "##########", "??" + "#" * 20])
    )


def _generate_local_phone(rng: Random) -> str:
    return _fill_pattern(
        rng, rng.choice(["###-###-####", "###-####", "0### ######", "### ### ####"])
    )


def _generate_address(rng: Random) -> str:
    house_number = rng.randint(1, 10 ** rng.randint(1, 4))
    return f"{house_number} {_generate_name(rng)} {rng.choice(STREET_WORDS)}"


_VALUE_GENERATORS: dict[str, Callable[[Random], str]] = {
    "name": _generate_name,
    "secret": _generate_secret,
    "account": _generate_account,
    "local_phone": _generate_local_phone,
    "address": _generate_address,
}
