"""Registry-specific column expressions: ids, code labels, dates, money,
addresses and contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.text import _col, text_or_empty

# Establishment status codes and their labels.
STATUS_LABELS = {"01": "Nula", "02": "Ativa", "03": "Suspensa", "04": "Inapta", "08": "Baixada"}
# Company size codes and their labels (the wording used in the enriched table).
SIZE_LABELS = {"00": "Nao informado", "01": "Micro empresa", "03": "Pequeno porte", "05": "Demais"}
# Head office / branch codes and their labels.
HEAD_OFFICE_LABELS = {"1": "Matriz", "2": "Filial"}

ACTIVE_STATUS = "02"


def _label(c: Column, labels: dict[str, str], default: Column) -> Column:
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(default)


def establishment_id(basico="cnpj_basico", ordem="cnpj_ordem", dv="cnpj_dv") -> Column:
    """14-character id: root || branch order || check digits (NULL if any is)."""
    return F.concat(_col(basico), _col(ordem), _col(dv))


def formatted_id(basico="cnpj_basico", ordem="cnpj_ordem", dv="cnpj_dv") -> Column:
    """NN.NNN.NNN/NNNN-NN by position, without checking the characters."""
    b = _col(basico)
    return F.concat(F.substring(b, 1, 2), F.lit("."), F.substring(b, 3, 3), F.lit("."),
                    F.substring(b, 6, 3), F.lit("/"), _col(ordem), F.lit("-"), _col(dv))


def legacy_formatted_id(joined) -> Column:
    """Punctuated only when the joined id is exactly 14 ASCII digits."""
    n = _col(joined)
    punct = F.concat(F.substring(n, 1, 2), F.lit("."), F.substring(n, 3, 3), F.lit("."),
                     F.substring(n, 6, 3), F.lit("/"), F.substring(n, 9, 4), F.lit("-"),
                     F.substring(n, 13, 2))
    return F.when(n.rlike("^[0-9]{14}$"), punct).otherwise(n)


def head_office_label(c="matriz_filial") -> Column:
    return _label(_col(c), HEAD_OFFICE_LABELS, F.lit(""))


def status_label(c="situacao_cadastral") -> Column:
    """Status description; unknown codes are shown raw."""
    return _label(_col(c), STATUS_LABELS, _col(c))


def size_label(c="porte_empresa") -> Column:
    """Company size description; unknown, empty or missing gives ''."""
    return _label(_col(c), SIZE_LABELS, F.lit(""))


def parse_capital(c="capital_social") -> Column:
    """Decimal-comma money text to double: every ',' becomes '.', then a
    safe cast; anything unparsable (e.g. '1.500,00', 'abc', '') is NULL."""
    number = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(number.rlike(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"), number.try_cast("double"))


def parse_yyyymmdd(c) -> Column:
    """Exactly eight ASCII digits forming a real calendar date, else NULL."""
    x = _col(c)
    return F.when(x.rlike("^[0-9]{8}$"), F.try_to_date(x, "yyyyMMdd"))


def street_line(kind="tipo_logradouro", street="logradouro") -> Column:
    """'<type> <street>' with outer spaces trimmed; NULL parts are ''."""
    return F.trim(F.concat(text_or_empty(kind), F.lit(" "), text_or_empty(street)))


def phone_display(ddd="ddd1", phone="telefone1") -> Column:
    """'(ddd) phone' when the phone is non-empty, else ''."""
    p = text_or_empty(phone)
    return F.when(p != "", F.concat(F.lit("("), text_or_empty(ddd), F.lit(") "), p)).otherwise(F.lit(""))


def has_text(c) -> Column:
    """True when the text is non-empty (NULL counts as empty)."""
    return text_or_empty(c) != ""


def legacy_address(kind="tipo_logradouro", street="logradouro", number="numero",
                   complement="complemento") -> Column:
    """'street, number - complement' joining only the non-empty trimmed parts."""
    k, s = F.trim(text_or_empty(kind)), F.trim(text_or_empty(street))
    n, c = F.trim(text_or_empty(number)), F.trim(text_or_empty(complement))
    rua = F.concat_ws(" ", F.when(k != "", k), F.when(s != "", s))
    with_number = (F.when(n == "", rua)
                   .when(rua == "", n)
                   .otherwise(F.concat(rua, F.lit(", "), n)))
    return (F.when(c == "", with_number)
            .when(with_number == "", c)
            .otherwise(F.concat(with_number, F.lit(" - "), c)))


def tax_flag(c) -> Column:
    """Strict option flag: exactly 'S' is yes; anything else or a missing
    tax row is no, never NULL."""
    return F.coalesce(_col(c) == "S", F.lit(False))


def tolerant_tax_flag(c) -> Column:
    """Tolerant option flag: upper(trim(x)) = 'S' is yes."""
    return F.coalesce(F.upper(F.trim(_col(c))) == "S", F.lit(False))
