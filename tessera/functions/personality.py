"""Decoding of four-letter personality type codes into cognitive functions.

The code ``abcd`` (``a`` in I/E, ``b`` in N/S, ``c`` in T/F, ``d`` in J/P)
decodes by rule rather than by a lookup table: the perceiving function is
``b`` and the judging function ``c``; with ``d`` = J they carry the
attitude suffixes ``i`` and ``e`` respectively, otherwise ``e`` and ``i``.
The dominant function is the one whose suffix matches ``a``; the other is
auxiliary. Temperament is ``N`` + ``c`` for intuitive types and ``S`` + ``d``
for sensing types. Anything but an exact upper-case code decodes to NULLs.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display label of each of the eight cognitive functions.
FUNCTION_LABELS = {
    "Ni": "Seer",
    "Ne": "Explorer",
    "Si": "Stalwart",
    "Se": "Tactician",
    "Fi": "Lover",
    "Fe": "Caregiver",
    "Ti": "Sage",
    "Te": "Commander",
}

VALID_CODE = r"^[IE][NS][TF][JP]\z"

PROFILE_COLUMNS = (
    "dominant_function",
    "auxiliary_function",
    "perceiving_function",
    "judging_function",
    "temperament",
    "dominant_label",
    "auxiliary_label",
    "judging_label",
    "perceiving_label",
    "type_pair_label",
)


def type_profile(code: Column | str) -> dict[str, Column]:
    """The ten decoded columns of a type code, keyed by output name."""
    code = F.col(code) if isinstance(code, str) else code
    valid = F.coalesce(code.rlike(VALID_CODE), F.lit(False))
    a, b, c, d = (F.substring(code, i, 1) for i in (1, 2, 3, 4))
    judging_type = d == F.lit("J")
    perceiving = F.concat(b, F.when(judging_type, F.lit("i")).otherwise(F.lit("e")))
    judging = F.concat(c, F.when(judging_type, F.lit("e")).otherwise(F.lit("i")))
    introvert = F.lower(a) == F.substring(perceiving, 2, 1)
    dominant = F.when(introvert, perceiving).otherwise(judging)
    auxiliary = F.when(introvert, judging).otherwise(perceiving)
    temperament = F.when(b == F.lit("N"), F.concat(F.lit("N"), c)).otherwise(F.concat(F.lit("S"), d))
    labels = F.create_map(*[F.lit(x) for x in chain.from_iterable(FUNCTION_LABELS.items())])

    def label(fn: Column) -> Column:
        return F.element_at(labels, fn)

    decoded = {
        "dominant_function": dominant,
        "auxiliary_function": auxiliary,
        "perceiving_function": perceiving,
        "judging_function": judging,
        "temperament": temperament,
        "dominant_label": label(dominant),
        "auxiliary_label": label(auxiliary),
        "judging_label": label(judging),
        "perceiving_label": label(perceiving),
        "type_pair_label": F.concat(label(dominant), F.lit("-"), label(auxiliary)),
    }
    return {name: F.when(valid, expr).cast("string") for name, expr in decoded.items()}
