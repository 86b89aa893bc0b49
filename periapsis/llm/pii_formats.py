"""What personal data looks like: the patterns that find spans, and the features that describe them. All is SQL.

Patterns take time linear in the text. Possessive quantifiers keep Java from recursing once per
repetition, and a look behind keeps it from scanning a long run anew from each of its characters.
"""

BEFORE, AFTER = 40, 16


def _match_count_sql(pattern: str) -> str:
    return f"regexp_count(hit.value, '{pattern}')"


def luhn_sum_sql(text: str) -> str:
    """SQL for the checksum of the digits in a text, which ends in 0 for a valid card number."""
    parts = f"transform(reverse(regexp_extract_all({text}, '[0-9]', 0)), (digit, at) -> int(digit) * (1 + at % 2))"
    return (
        f"aggregate({parts}, 0, (total, part) -> total + if(part > 9, part - 9, part))"
    )


_IS_LUHN_VALID = f"{luhn_sum_sql('hit.value')} % 10 = 0"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

# Formats that are always personal data: the pattern, and what a match `hit` must satisfy besides.
STRICT_FORMATS = {
    "email": (
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        rf"hit.value RLIKE r'^{_OCTET}(?:\.{_OCTET}){{3}}$'",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"{_match_count_sql('[0-9]')} IN (14, 15, 16, 17, 18, 19) AND {_IS_LUHN_VALID}",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_match_count_sql('[0-9]')} IN (10, 11, 12, 13, 14, 15)",
    ),
}

_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
_NUMBER_END_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"

# Patterns that propose spans for the trees to judge. They overlap and err on the side of too many.
CANDIDATE_PATTERNS = {
    "masked_email": (
        rf"(?<!{_MAILBOX}){_MAILBOX}++(?:{_AT}{_LABEL}++(?:(?:{_DOT}|\.){_LABEL}++){{1,6}}"
        rf"| (?:at|AT) {_LABEL}++(?:{_DOT}{_LABEL}++){{1,6}})"
    ),
    "other_phone": (
        r"(?=[0-9(+])(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})"
        rf"(?:[ .-]?[0-9]{{2,4}}){{2,4}}{_NUMBER_END_BOUNDARY}"
    ),
    "other_card": r"[0-9](?<![0-9].)[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    "national_id": rf"[0-9](?<![\w-].)[0-9]{{2}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_NUMBER_END_BOUNDARY}",
    "bank_account": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    "ipv6": r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?![\w:])",
    "birth_date": rf"[0-9](?<![\w./-].)[0-9]{{0,3}}([./-])[0-9]{{1,2}}\1[0-9]{{2,4}}{_NUMBER_END_BOUNDARY}",
    "secret": r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+[0-9])[\w+/-]++",
    "password": r"(?<=[=:] ?[\x22\x27]?)[^\s\x22\x27]{6,}+",
}

# Every match of the patterns above has one of these in it or just before it, so other texts need no search.
PREFILTER_PATTERN = r"[0-9@=:\[(]| dot | DOT "

# Words shortly before a span that speak for its kind, and words that speak for something harmless.
CONTEXT_CUES = {
    "masked_email": "mail|contact|write|reach|correo|courriel",
    "other_phone": r"phone|\btel|\btél|call|mobil|móvil|fax|cell|handy|whatsapp",
    "other_card": r"card|visa|amex|karte|carte|tarjeta|\bpay|\bpaid",
    "national_id": r"\bssn|social security|\btax|passport|national",
    "bank_account": "iban|account|bank|konto|compte|cuenta|transfer",
    "ipv6": r"\bip|address|host|client",
    "birth_date": r"born|birth|\bdob\b|geboren|\bnée? le|naissance|nacid|nacimiento",
    "secret": r"key|token|secret|bearer|auth|credential|pass|\bpwd",
    "password": r"(?:pass(?:word|wd|phrase|wort|e)?|pwd|contraseña|secret|token|key)\W{1,4}$",
}
NON_PII_CUES = (
    r"order|invoice|isbn|\bref\b|serial|part|\bsku|ticket|tracking|version|build|commit|\bsha|md5|checksum|hash"
    r"|uuid|released|published|updated|\bdue\b|total|price|timestamp|pages|model"
)

_KIND_CUE = " ".join(
    f"WHEN '{kind}' THEN lower(hit.before) RLIKE r'{cues}'"
    for kind, cues in CONTEXT_CUES.items()
)
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|[sr]k[_-]|xox[abp]-|eyJ"

# What the trees know of a candidate `hit`, as integers from 0 to 100.
FEATURES = {
    **{kind: f"int(hit.kind = '{kind}')" for kind in CANDIDATE_PATTERNS},
    "length": "least(length(hit.value), 100)",
    "digits": f"least({_match_count_sql('[0-9]')}, 100)",
    "capitals": f"least({_match_count_sql('[A-Z]')}, 100)",
    "groups": f"least({_match_count_sql('[0-9A-Za-z]+')}, 100)",
    "digit_runs": f"least({_match_count_sql('[0-9]+')}, 100)",
    "first_group": "least(length(regexp_extract(hit.value, '[0-9A-Za-z]+', 0)), 100)",
    "last_group": "least(length(regexp_extract(reverse(hit.value), '[0-9A-Za-z]+', 0)), 100)",
    "opens_like_phone": "int(hit.value RLIKE '^[0(+]')",
    "opens_like_card": "int(hit.value RLIKE '^[3-6]')",
    "opens_like_key": f"int(hit.value RLIKE '^(?:{_KEY_PREFIXES})')",
    "has_dash": "int(contains(hit.value, '-'))",
    "has_dot": "int(contains(hit.value, '.'))",
    "has_slash": "int(contains(hit.value, '/'))",
    "has_bracket": r"int(hit.value RLIKE r'[\[(]')",
    "has_double_colon": "int(contains(hit.value, '::'))",
    "is_hexadecimal": "int(hit.value RLIKE '^[0-9a-f-]++$')",
    "ends_like_domain": r"int(hit.value RLIKE r'(?i)\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$')",
    "passes_luhn": f"int({_IS_LUHN_VALID})",
    "cue": f"int(CASE hit.kind {_KIND_CUE} END)",
    "harmless_cue": f"int(lower(right(hit.before, 20)) RLIKE r'{NON_PII_CUES}')",
    "is_assigned": r"int(hit.before RLIKE r'[=:] ?[\x22\x27]?$')",
    "continues_word": r"int(hit.before RLIKE r'(?:\w[./-]?|[#$€])$')",
    "unit_follows": r"int(hit.after RLIKE r'^ ?(?:€|(?:km|kg|ms|bytes|USD|EUR|dollars|people|views|units)\b)')",
}
