"""Outcome classification of a closed case.

Results are codes: ``'1'`` not improved, ``'2'`` improved, ``'3'`` cannot
tell.  Branches are tried in order and the first match wins; a comparison with
an unknown (NULL) input counts as false, exactly like SQL ``CASE WHEN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_IMPROVED = "1"
IMPROVED = "2"
CANNOT_TELL = "3"

# Outcome-score gain that counts as improvement, for adults and for children.
ADULT_AGE = 15
ADULT_MIN_GAIN = 4
CHILD_MIN_GAIN = 7
# Improvement ratings below this value are an improvement (0 = not assessed).
IMPROVED_BELOW = 4


def score_gain(var: Column, age: Column) -> Column:
    """True when the score change is large enough for the patient's age.

    Never NULL: unknown inputs count as no gain.
    """
    adult = (var >= ADULT_MIN_GAIN) & (age >= ADULT_AGE)
    child = (var >= CHILD_MIN_GAIN) & (age < ADULT_AGE)
    return F.coalesce(adult | child, F.lit(False))


def condition_at_exit(n: Column, mhos: Column, cgi: Column, var: Column,
                      age: Column) -> Column:
    """Decision table for the condition of a case at closure.

    ``n`` consultation count, ``mhos`` highest outcome score over the case,
    ``cgi`` improvement rating, ``var`` outcome-score change, ``age`` in years.
    """
    gain = score_gain(var, age)
    lit = F.lit
    return (
        F.when(n == 1, lit(CANNOT_TELL))
        .when((mhos > 0) & (cgi > 0),
              F.when(gain & (cgi < IMPROVED_BELOW), lit(IMPROVED)).otherwise(lit(NOT_IMPROVED)))
        .when((mhos > 0) & (cgi.isNull() | (cgi == 0)),
              F.when(gain, lit(IMPROVED)).otherwise(lit(NOT_IMPROVED)))
        .when((mhos == 0) & (cgi > 0),
              F.when(cgi < IMPROVED_BELOW, lit(IMPROVED)).otherwise(lit(NOT_IMPROVED)))
        .otherwise(lit(NOT_IMPROVED))
    )


def session_mode(face_to_face: Column, remote: Column) -> Column:
    """``'1'`` face to face only, ``'2'`` both, ``'3'`` remote only, else NULL.

    Inputs are the stored count texts, compared with ``'0'`` as text.
    """
    t, r = face_to_face, remote
    return (
        F.when((t != "0") & (r != "0"), F.lit("2"))
        .when((t != "0") & (r == "0"), F.lit("1"))
        .when((t == "0") & (r != "0"), F.lit("3"))
    )
