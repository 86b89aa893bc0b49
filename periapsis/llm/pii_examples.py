"""Synthetic labelled sentences for fitting the PII model when no annotated corpus is available.

No value is real PII: each is a template filled with characters chosen by hash. In a template, # is a
digit, ^ an uppercase letter, ~ a lowercase letter, % a hexadecimal digit and * a letter or digit. A
trailing ? is the Luhn check digit of a card number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periapsis.llm.pii_formats import luhn_sum_sql

_ALPHABETS = {
    "#": "0123456789",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "%": "0123456789abcdef",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}

_PHONE_PREFIXES = "call |phone: |Tel. |mobile |fax |téléphone |Handy "
_NUMBER_PREFIXES = (
    "order |invoice no. |serial |tracking number |ticket |part |SKU |ref "
)
_SECRET_PREFIXES = 'token = "|api_key=|secret: |Bearer |password=|the access key is '
_DATE_TEMPLATES = "19##-0#-1#|0#/1#/19##|1#.0#.20##|#/#/##"

# Each entry holds the PII kind ('' for a hard negative), the context prefixes and the value templates.
_EXAMPLE_TEMPLATES = (
    (
        "masked_email",
        "|mail |write to ",
        "~~~~[at]~~~~~[dot]com|~~~.~~~~ (at) ~~~~~.org|~~~~## [at] ~~~~ [dot] ~~",
    ),
    (
        "masked_email",
        "|contact ",
        "~~~~~ at ~~~~~~ dot com|~~~~ AT ~~~~ DOT net|~~~~~~ at ~~~ dot ~~~~ dot edu",
    ),
    (
        "",
        "|we ",
        "look at the dot ~~~~~|point at a dot ~~~~|stare at that dot on|aim at one dot and",
    ),
    (
        "other_phone",
        f"|||{_PHONE_PREFIXES}",
        "(###) ###-####|###-###-####|###.###.####|0## #### ####|0# ## ## ## ##",
    ),
    (
        "other_phone",
        f"|||{_PHONE_PREFIXES}",
        "+# (###) ###-####|+## ### ### ####|+## ## #### ####|+#-###-###-####",
    ),
    ("other_phone", _PHONE_PREFIXES, "##########|###-####|### ### ###|#### ######"),
    (
        "",
        _NUMBER_PREFIXES,
        "###-###-####|##########|###-##-####|#########|####-####-####-####|4###############|###-####",
    ),
    (
        "",
        "|about |total $",
        "1#########|2########|3######|## ### ###|2##.###.###|1####.####|19##-20##|1# 2# 3# 4#",
    ),
    (
        "",
        "|ISBN |at ",
        "978-##-####-###|978##########|1###############|9##############|19## 19## 20## 20##",
    ),
    (
        "",
        "|host |version ",
        "1#.1##.1##.1##|2#.1#.1##.1#|1##.1##.1#.1##|3##.4##.5##.6##",
    ),
    (
        "other_card",
        "|||card ",
        "4##############?|5### #### #### ###?|4###-####-####-###?|37## ###### ####?",
    ),
    ("other_card", "card |paid with |Visa: ", "4###############|5### #### #### ####"),
    (
        "",
        "",
        "################|4###############|#### #### #### ####|####-####-####-####",
    ),
    ("national_id", "|SSN |social security number ", "###-##-####"),
    ("national_id", "SSN: |tax id |passport ", "#########|### ## ####"),
    (
        "bank_account",
        "|IBAN |account: ",
        "DE## #### #### #### #### ##|GB##^^^^##############|FR## #### #### #### ####",
    ),
    ("", f"|model |{_NUMBER_PREFIXES}", "^^##^^######|^^## ^^^^ ####|^^###########"),
    (
        "ipv6",
        "|client |address ",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|fe80::%%%%:%%%%|2001:db8::%%%",
    ),
    ("", "|at |ratio ", "1#:3#:2#|#:1#:4#|#:#:#|0#:1#:2#:###"),
    (
        "birth_date",
        "born |born on |date of birth: |DOB |geboren am |né le ",
        _DATE_TEMPLATES,
    ),
    ("", "|on |released |updated: |due |version ", f"{_DATE_TEMPLATES}|#.#.##"),
    (
        "secret",
        f"|||{_SECRET_PREFIXES}",
        f"AKIA^^##^^^#^^^^^^^^|AKIA^^^^^^^^^^#^^^^^|ghp_#{'*' * 35}|sk-#{'*' * 31}",
    ),
    (
        "secret",
        _SECRET_PREFIXES,
        f"{'%' * 18}|{'%' * 32}|{'%' * 40}|#{'*' * 23}|#{'*' * 19}/{'*' * 19}",
    ),
    (
        "",
        "|commit |sha256: |checksum=",
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}",
    ),
    (
        "",
        "|example.com/|file ",
        "~~~~~-~~~~-~~~~~~-20##|~~~~/20##/0#/~~~~~~~|^~~~~~^~~~~~^~~~~##|~~~~~~_~~~~~~~_v#",
    ),
    ("", "", "~~~~~~~~~~~~~~~~#|~~~~~~~~~#~~~~~~~~~~|^~~~~~~~~~~~~~~~~~####"),
    (
        "password",
        'password: |password=|pwd = "|Passwort: |secret=',
        "^~~~~~##!|********|~~~~~~~~~|~~~~~~##|**********",
    ),
    (
        "",
        'Note: |name=|http:|mode = "|License: |x = |Title: ',
        "^~~~~~~~|//~~~~.org/~~~|~~~~~~~~~|~~~~(~,#)|^^^-#.#",
    ),
)

_SENTENCE_PREFIXES = "|Thanks for asking. |As agreed yesterday, |Bitte beachten Sie das. |1. |The form lists it all\\n"
_SENTENCE_SUFFIXES = (
    '|.| and nothing else.|, as before|"| pour le moment| was noted in 2019.'
)


def generate_example_sentences(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate `count` sentences as `text`, with `spans` giving the `kind`, `start` and `end` of the PII in each."""

    def choice_sql(choices: str, salt: int) -> str:
        return f"split_part({choices}, '|', int(pmod(xxhash64(id, {salt}), regexp_count({choices}, '[|]') + 1)) + 1)"

    example_structs = ", ".join(
        "struct('{}' AS kind, '{}' AS leads, '{}' AS forms)".format(*example)
        for example in _EXAMPLE_TEMPLATES
    )
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substring('{alphabet}', int(pmod(xxhash64(place, id), {len(alphabet)})) + 1, 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    template_chars = f"split({choice_sql('example.forms', 1)}, '')"
    parts_df = spark.range(count, numPartitions=4).selectExpr(
        "id",
        f"array({example_structs})[int(id % {len(_EXAMPLE_TEMPLATES)})] AS example",
    )
    parts_df = parts_df.selectExpr(
        "example.kind",
        f"concat({choice_sql(f"'{_SENTENCE_PREFIXES}'", 2)}, {choice_sql('example.leads', 3)}) AS lead",
        f"array_join(transform({template_chars}, (mark, place) -> CASE mark {placeholder_cases} ELSE mark END), '') AS value",
        f"{choice_sql(f"'{_SENTENCE_SUFFIXES}'", 4)} AS ending",
    )
    parts_df = parts_df.withColumn(
        "value",
        F.expr(
            f"replace(value, '?', pmod(-{luhn_sum_sql("replace(value, '?', '0')")}, 10))"
        ),
    )
    span_sql = (
        "struct(kind, length(lead) AS start, length(lead) + length(value) AS end)"
    )
    return parts_df.selectExpr(
        "concat(lead, value, ending) AS text",
        f"if(kind = '', array(), array({span_sql})) AS spans",
    )
