"""Replacing personal data by pseudonyms of the same format.

Card numbers, phone and social security numbers, dates, IP addresses and the
names in mail addresses are permuted by a keyed Feistel network among all
values of their format. The same value gets the same pseudonym in every
document, so records stay linked, and who has the key can turn pseudonyms
back. Card numbers keep a right check digit, dates stay real dates.

Everything is one Spark expression of a text; nothing leaves the JVM. What is
derived from the key stands in that expression, so Spark is told to leave it out
of the plans that it prints and logs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

# What a derived key looks like, and the setting with what plans must not show.
DERIVED, REDACTED = "pseudonym-key-{}", "spark.sql.redaction.string.regex"

_EDGE = r"(?<![0-9A-Za-z_.+-])"
_END = r"(?![0-9A-Za-z_]|[.-][0-9])"

# What each kind of value looks like, in the order in which they are tried.
KINDS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "address": _EDGE + r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}" + _END,
    "date": _EDGE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})" + _END,
    "social": _EDGE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END,
    "phone": r"(?<![0-9A-Za-z_.+-])(?:\+[0-9]{1,3}[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}" + _END
             + r"|(?<![0-9A-Za-z_+])\+[0-9]{8,15}" + _END,
}

# Cards are looked for in rows of digit groups, as a card can stand next to
# other numbers. A row ends where a value of another kind starts.
_OTHER = "|".join(KINDS[kind] for kind in ("date", "social", "phone"))
_GROUP = r"[0-9]++(?![A-Za-z_]|[.][0-9]|-[0-9]++(?:[A-Za-z_]|[.][0-9]))"
KINDS["card"] = _EDGE + rf"(?=[0-9](?:[ -]?[0-9]){{12}}){_GROUP}(?:(?:-| (?!{_OTHER})){_GROUP})*+"

# The digit groups of a card: as most are printed, and any that are taken for one.
_PRINTED = "^[ -]?(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$"
_GROUPED = "^[ -]?[0-9]{4,}(?:[ -][0-9]{3,})*$"

# Dates of these months, counted from the first, are permuted: those up to the
# 12th day of a month among themselves, and the later ones. So a date that can
# be read in one order only has a pseudonym that can be read in that order only.
FIRST_DAY, MONTHS = "1900-01-01", 2472
EARLY, LATE = (206, 144), (211, 216)

_LETTERS, _BASE_26 = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"


def _hidden(key: str) -> str:
    """A key derived from ``key`` that printed and logged plans do not show."""
    settings, look = SparkSession.active().conf, DERIVED.format("[0-9a-f]{64}")
    others = settings.get(REDACTED, None)
    if look not in (others or ""):
        settings.set(REDACTED, f"{others}|{look}" if others else look)
    return DERIVED.format(hashlib.sha256(key.encode()).hexdigest())


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, then: str) -> str:
    """``then``, in which ``name`` stands for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {then})[0]"


def _feistel(a: str, b: str, size_a: str, size_b: str, label: str, key: str, back: bool) -> str:
    """Permute the pairs (a, b) with a < size_a and b < size_b; ``back`` undoes it."""
    sign, order = ("-", f"{ROUNDS}, 1, -1") if back else ("+", f"1, {ROUNDS}")

    def mask(other: str) -> str:
        digest = f"sha2(concat_ws('|', {_text(key)}, '{label}', {size_a}, {size_b}, i, {other}), 256)"
        return f"cast(conv(substr({digest}, 1, 12), 16, 10) as bigint)"

    return (f"aggregate(sequence({order}), named_struct('a', {a}, 'b', {b}), (s, i) -> if(i % 2 = 1, "
            f"named_struct('a', pmod(s.a {sign} {mask('s.b')}, {size_a}), 'b', s.b), "
            f"named_struct('a', s.a, 'b', pmod(s.b {sign} {mask('s.a')}, {size_b}))))")


def _symbols(text: str, base: int, label: str, key: str, back: bool) -> str:
    """Permute texts of up to 18 symbols of a number system among those of their length."""
    def number(part: str) -> str:
        return f"coalesce(cast(conv(nullif({part}, ''), {base}, 10) as bigint), 0L)"

    def part(value: str, size: str) -> str:
        return f"lpad(lower(conv(cast({value} as string), 10, {base})), {size}, '0')"

    halves = _feistel(number("substr(t, 1, length(t) div 2)"), number("substr(t, 1 + length(t) div 2)"),
                      f"cast(round(pow({base}, length(t) div 2)) as bigint)",
                      f"cast(round(pow({base}, length(t) - length(t) div 2)) as bigint)", label, key, back)
    joined = f"concat({part('p.a', 'length(t) div 2')}, {part('p.b', 'length(t) - length(t) div 2')})"
    return _let("t", text, _let("p", halves, joined))


def _runs(text: str, base: int, most: int, label: str, key: str, back: bool) -> str:
    """Permute texts of any length, in runs of at most ``most`` symbols."""
    one = _symbols("run", base, label, key, back)
    return f"array_join(transform(regexp_extract_all({text}, '.{{1,{most}}}', 0), run -> {one}), '')"


def _refill(pattern: str, symbols: str, kind: str) -> str:
    """``pattern`` with its characters of a kind replaced, in order, by ``symbols``."""
    return _let("w", symbols, f"array_join(transform(sequence(1, length({pattern})), c -> "
                f"if(substr({pattern}, c, 1) rlike '{kind}', "
                f"substr(w, length(regexp_replace(substr({pattern}, 1, c), '(?!{kind}).', '')), 1), "
                f"substr({pattern}, c, 1))), '')")


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _check_sum(digits: str, doubled: int) -> str:
    """Luhn sum of digits, doubling every second one from the right, the last if ``doubled`` is 0."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (d, n) -> if(n % 2 = {doubled}, "
            "cast(d as int) * 2 - if(d > '4', 9, 0), cast(d as int))), 0, (x, y) -> x + y)")


def _moved_date(key: str, back: bool) -> str:
    """SQL for the pseudonym of the date ``day`` in the month number ``month``."""
    def moved(number: str, sizes: tuple[int, int], label: str) -> str:
        halves = _feistel(f"n div {sizes[1]}L", f"n % {sizes[1]}L", f"{sizes[0]}L", f"{sizes[1]}L", label, key, back)
        return _let("n", f"cast({number} as bigint)", _let("p", halves, f"cast(p.a * {sizes[1]} + p.b as int)"))

    early = _let("e", moved("month * 12 + day(day) - 1", EARLY, "early date"),
                 f"date_add(add_months(date'{FIRST_DAY}', cast(e div 12 as int)), e % 12)")
    # Late days are numbered without the early ones; the month of a number is known to within one.
    share = f"{LATE[0] * LATE[1] / MONTHS}D"
    dates = (f"transform(sequence(-1, 1), near -> {_let('k', f'cast(floor(l / {share}) as int) + near', _let(
        'made', f"date_add(date'{FIRST_DAY}', l + 12 * (k + 1))",
        'if(day(made) > 12 and (year(made) - 1900) * 12 + month(made) - 1 = k, made, null)'))})")
    late = _let("l", moved(f"datediff(day, date'{FIRST_DAY}') - 12 * (month + 1)", LATE, "late date"),
                f"array_max({dates})")
    return f"if(day(day) > 12, {late}, {early})"


def _card_pieces(key: str, back: bool) -> str:
    """SQL for the row of digit groups ``m`` cut at its card numbers, which are replaced; NULL if it has none.

    Every second piece is a card. A card is a stretch of whole groups with a
    right check digit. Where such stretches overlap, usual groupings come
    first, then longer ones, then those further left.
    """
    shape = (f"case when length(d) not between 13 and 19 or {_check_sum('d', 1)} % 10 <> 0 then null "
             f"when part rlike {_text(_PRINTED)} then 0 when n = size(parts) or part rlike {_text(_GROUPED)} then 1 end")
    stretch = _let("part", "array_join(slice(parts, start, n), '')", _let(
        "d", _digits("part"), f"named_struct('shape', {shape}, 'digits', -length(d), 'start', start, 'n', n)"))
    # A card has at most 19 groups.
    found = (f"array_sort(filter(flatten(transform(sequence(1, size(parts)), start -> transform("
             f"sequence(1, least(19, size(parts) + 1 - start)), n -> {stretch}))), f -> f.shape is not null))")
    apart = _let("f", found, "aggregate(f, slice(f, 1, 0), (kept, f) -> if(exists(kept, k -> f.start < k.start + k.n "
                             "and k.start < f.start + f.n), kept, concat(kept, array(f))))")
    cards = f"array_sort(transform({apart}, f -> named_struct('start', f.start, 'end', f.start + f.n)))"
    body = _symbols("substr(d, 1, length(d) - 1)", 10, "card", key, back)
    new = _let("x", body, f"concat(x, (10 - {_check_sum('x', 0)} % 10) % 10)")
    card = _let("part", "array_join(slice(parts, f.start, f.end - f.start), '')",
                _let("d", _digits("part"), _refill("part", new, "[0-9]")))
    before = _let("from_part", "if(i = 0, 1, cards[i - 1].end)",
                  "array_join(slice(parts, from_part, f.start - from_part), '')")
    pieces = (f"concat(flatten(transform(cards, (f, i) -> array({before}, {card}))), "
              "array(array_join(slice(parts, cards[size(cards) - 1].end, size(parts)), '')))")
    parts = f"if(m rlike {_text(_PRINTED)}, array(m), regexp_extract_all(m, '[ -]?[0-9]+', 0))"
    return _let("parts", parts, _let("cards", cards, f"if(size(cards) = 0, null, {pieces})"))


def _pseudonym(kind: str, key: str, back: bool, slashed: str) -> str:
    """SQL for the pseudonym of ``m``; NULL if it is not a valid value of the kind."""
    if kind == "mail":
        letters = f"translate(regexp_replace(lower(name), '[^a-z]', ''), '{_LETTERS}', '{_BASE_26}')"
        renamed = f"translate({_runs(letters, 26, 12, 'letters', key, back)}, '{_BASE_26}', '{_LETTERS}')"
        numbered = _runs(_digits("name"), 10, 18, "digits", key, back)
        name = _let("v", _refill("name", renamed, "[A-Za-z]"), _refill("v", numbered, "[0-9]"))
        return _let("name", "substring_index(m, '@', 1)", f"concat({name}, '@', substring_index(m, '@', -1))")
    if kind == "address":
        octets = "transform(split(m, '[.]'), o -> cast(o as bigint))"
        moved = _feistel("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536L", "65536L", kind, key, back)
        out = _let("p", moved, "concat_ws('.', p.a div 256, p.a % 256, p.b div 256, p.b % 256)")
        return _let("o", octets, f"if(array_max(o) < 256, {out}, null)")
    if kind == "date":
        other = "dd/MM/yyyy" if slashed == "MM/dd/yyyy" else "MM/dd/yyyy"
        form = (f"case when m like '____-%' then 'yyyy-MM-dd' when m not like '%/%' then 'dd.MM.yyyy' "
                f"when try_to_date(m, '{slashed}') is null then '{other}' else '{slashed}' end")
        return _let("form", form, _let("day", "try_to_date(m, form)", _let(
            "month", "(year(day) - 1900) * 12 + month(day) - 1",
            f"if(month between 0 and {MONTHS - 1}, date_format({_moved_date(key, back)}, form), null)")))
    # The country code of a phone number stays.
    code = "regexp_extract(m, '^([+][0-9]{1,3}(?=[ (-])|[+][0-9]{2})?', 0)" if kind == "phone" else "''"
    rest = _let("r", "substr(m, 1 + length(k))", _refill("r", _symbols(_digits("r"), 10, kind, key, back), "[0-9]"))
    return _let("k", code, f"concat(k, {rest})")


def pseudonymized(column: str, key: str, back: bool = False, month_first: bool = False) -> Column:
    """A struct of ``text`` with pseudonyms, and ``found``: how many values of each kind it had.

    ``back`` turns pseudonyms made with the same key into the values again.
    Numbers that fail their check (card numbers with a wrong check digit,
    impossible dates, octets above 255) stay as they are and do not count. A
    NULL text stays NULL and has no values. Dates with slashes are read day
    first, or month first with ``month_first``, and in the other order if that
    gives no date. Between other groups of digits a card is told by its check
    digit alone, so one in ten groupings may be taken for another one there,
    and ``back`` can then miss the value.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    key = _hidden(key)
    text, any_kind = f"`{column}`", _text("|".join(KINDS.values()))
    slashed = "MM/dd/yyyy" if month_first else "dd/MM/yyyy"
    kind = " ".join(f"when m rlike {_text('^(?:' + look + ')$')} then '{name}'"
                    for name, look in KINDS.items() if name != "card")
    # In pieces, every second one a pseudonym.
    pieces = "if(v is null, null, array('', v))"
    new = " ".join(f"when '{name}' then {_let('v', _pseudonym(name, key, back, slashed), pieces)}"
                   for name in KINDS if name != "card")
    # Most texts have no digit and no @, and need no closer look.
    found = f"if({text} rlike '[0-9@]', regexp_extract_all({text}, {any_kind}, 0), array())"
    values = (f"transform({found}, m -> "
              f"{_let('kind', f"case {kind} else 'card' end", f'named_struct({_text("kind")}, kind, {_text("old")}, m, '
                                                  f'{_text("new")}, case kind {new} else {_card_pieces(key, back)} end)')})")
    joined = (f"if(size(values) = 0, {text}, array_join(zip_with(split({text}, {any_kind}, -1), values, "
              "(plain, v) -> concat(plain, coalesce(array_join(v.new, ''), v.old, ''))), ''))")
    counts = ", ".join(f"'{name}', aggregate(filter(values, v -> v.kind = '{name}' and v.new is not null), 0, "
                       "(n, v) -> n + cast(size(v.new) div 2 as int))"
                       for name in KINDS)
    made = _let("values", f"coalesce({values}, array())", f"named_struct('text', {joined}, 'found', named_struct({counts}))")
    return F.expr(made)
