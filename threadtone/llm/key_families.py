"""Synthetic keys and non-secret lookalikes for training and testing the secret scanner.

Each family is a template. ``{hex:20-31}`` expands to 20 to 31 characters of the named alphabet,
``{a|b}`` to one of the choices, and ``{word}``, ``{Word}`` and ``{WORD}`` to a word in that case.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from threadtone.llm.char_cnn import Example

KEY_FAMILIES = {
    "alphanumeric": "{alnum:20-48}",
    "lower_base36": "{lower36:20-40}",
    "upper_base36": "{upper36:16-32}",
    "base64": "{base64:22-86}{|=|==}",
    "base32": "{base32:16-52}",
    "url_base64": "{url64:22-64}",
    "short_hex": "{hex:20-31}",
    "upper_hex": "{HEX:20-64}",
    "named_hex": "{word}{-|_}{hex:24-31}",
    "letters": "{letters:20-40}",
    "prefixed": "{lower:2-4}_{alnum:30-40}",
    "prefixed_lower": "{lower:2-5}{-|_}{lower36:24-36}",
    "staged": "{lower:2-2}_{live|test|prod}_{alnum:24-32}",
    "licence": "{upper36:5-6}-{upper36:5-6}-{upper36:5-6}-{upper36:5-6}-{upper36:5-6}",
    "numbered": "{lower:4-4}-{digits:10-13}-{alnum:24-32}",
    "dotted": "{upper:2-2}.{url64:22-22}.{url64:30-43}",
    "web_token": "eyJ{url64:17-33}.eyJ{url64:20-50}.{url64:43-43}",
    "regional_hex": "{hex:24-31}-{lower:2-2}{digits:1-2}",
    "grouped": "{alnum:6-8}-{alnum:6-8}-{alnum:6-8}-{alnum:6-8}",
    "recovery_code": "{upper36:8-12}{-|_|.}{upper36:8-12}{-|_|.}{upper36:8-12}",
}

NON_SECRET_TEMPLATES = {
    "camel_case": "{word}{Word}{Word}",
    "pascal_case": "{Word}{Word}{Word}{Word}",
    "leading_acronym": "{upper:2-4}{Word}{Word}",
    "inner_acronym": "{word}{upper:2-4}{Word}",
    "sized_type": "{Word}{8|16|32|64|256|2|4}{Word}{Word}",
    "constant": "{WORD}_{WORD}_{digits:1-4}",
    "snake_case": "{word}_{word}{digits:1-3}_{word}",
    "slug": "{word}-{word}-{word}-20{digits:2-2}",
    "photo": "{upper:3-3}{_|-|}20{digits:6-6}.{jpg|png|mp4|JPG|HEIC}",
    "document": "{Word}_{word}_v{digits:1-2}.{pdf|docx|xlsx|txt|csv|jpg}",
    "order_number": "{upper:2-4}-{digits:4-8}-{digits:3-6}",
    "dated_file": "{WORD}_20{digits:6-6}_{digits:2-6}.{log|zip|sql|png}",
    "path": "/{word}/{word}{digits:1-2}/{word}.{py|js|html|json}",
    "address": "//www.{word}.{com|org|net}/{word}/{digits:2-7}",
    "qualified_name": "{org|com|java}.{word}.{word}.{Word}{Word}",
    "host": "{word}-{digits:1-3}.{word}.{word}.{com|net|io}",
    "mail": "{word}.{word}{digits:1-4}@{word}.{com|org|de|fr}",
    "timestamp": "20{digits:2-2}-0{digits:1-1}-{digits:2-2}T{digits:2-2}",
    "network_address": "{digits:2-3}.{digits:2-3}.{digits:1-3}.{digits:1-3}",
    "number": "{digits:12-20}",
    "phone": "{+|}{digits:1-3}-{digits:3-4}-{digits:3-4}-{digits:4-4}",
    "user_name": "{Word}{word}{digits:2-4}",
    "release": "{word}-{digits:1-1}.{digits:1-2}.{digits:1-2}{-rc1|.tar.gz|-x86_64|-amd64}",
    "standard": "{ISO|RFC|IEEE|CVE|ISBN}{-|}{digits:3-4}-{digits:4-9}",
    "setting": "{WORD}{digits:1-2}_{WORD}_{WORD}",
    "handle": "{word}{word}{digits:1-4}",
    "dated_folder": "20{digits:2-2}{/|-}0{digits:1-1}{/|-}{digits:2-2}{/|_}{Word}",
    "product": "{Word}-{upper:1-3}{digits:2-4}-{Word}",
    "code_name": "{WORD}-{digits:1-3}-{word}",
    "trailing_acronym": "{word}{Word}{upper:2-4}{|2|64}",
    "snapshot": "{word}-20{digits:6-6}T{digits:6-6}Z",
    "macro": "{WORD}_{WORD}{8|16|32|128|256}_{WORD}",
    "versioned_name": "{Word}{Word}{V|}{digits:1-2}",
}

_ALPHABETS = {
    "digits": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "letters": string.ascii_letters,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "lower36": string.digits + string.ascii_lowercase,
    "upper36": string.digits + string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "alnum": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "url64": string.digits + string.ascii_letters + "-_",
}

# Words commonly found in identifiers and file names.
_WORDS = """
    account action add admin array async backup base block buffer build by cache check class client
    column config content context copy count create data date default delete draft element error
    event export factory field file filter final find format from get group handler header home http
    id image index info input item job json length library list load local manager map max media
    message model name network new node number object of on open option output page parse path photo
    point project query queue read record report request response result script search server
    service set size sql start state stream string system table text time to type update url user
    value view window with work write xml
""".split()

# Prefix and suffix templates, shared by secret and non-secret values.
_CONTEXT_TEMPLATES = [
    ("{word} {word} {word} ", " {word}"),
    ("{Word} {word}{,|.|:} {word} ", "{.|,} {word}"),
    ("{word} {word}.\n", "\n{Word}"),
    ("{word}_{word} = {'|\"}", "{'|\"}\n{word}"),
    ("{word} {WORD}{=|: }", "\n{word}"),
    ("{word}.{word}(", ");"),
    ("", ""),
]


def generate_synthetic_example(
    template: str, contexts: Sequence[Example], rng: Random
) -> Example:
    """Generate an example from ``template``.

    If ``contexts`` is non-empty, half of the examples take their surrounding text and vocabulary
    from it.
    """
    if contexts and rng.random() < 0.5:
        prefix, _, suffix = rng.choice(contexts)
        words = re.findall("[a-z]{2,}", f"{prefix} {suffix}".lower()) or _WORDS
        return prefix, _fill_template(template, words, rng), suffix
    prefix, suffix = rng.choice(_CONTEXT_TEMPLATES)
    return tuple(
        _fill_template(part, _WORDS, rng) for part in (prefix, template, suffix)
    )


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, _, length_range = match[1].partition(":")
        if name in _ALPHABETS:
            length = rng.randint(*map(int, length_range.split("-")))
            return "".join(rng.choices(_ALPHABETS[name], k=length))
        case_fn = {"word": str.lower, "Word": str.title, "WORD": str.upper}.get(name)
        return (
            case_fn(rng.choice(words)) if case_fn else rng.choice(match[1].split("|"))
        )

    return re.sub(r"\{(.*?)\}", expand_placeholder, template)
