"""The individual mental-health care program, as rule configuration.

Stages: **F** first visit, **C** consultation (repeats), **X** closure.
Identifiers are those of the tracker extract this package ships jobs for;
deployments with other uids build their own :class:`MentalHealthIds`.
"""

from __future__ import annotations

from dataclasses import dataclass

from carepath.operators.rules import (
    AnyMatchingFlag,
    ConditionAtExit,
    CopyValue,
    CountMatching,
    DaysBetween,
    DivideValues,
    FollowupCount,
    NumberEvents,
    SaveEventCount,
    SessionMode,
    SubtractValues,
    TotalBeneficiaries,
    first,
    last,
)
from carepath.plans.program import Program


@dataclass(frozen=True)
class MentalHealthIds:
    """Program and stage uids of the individual program in one tracker."""

    program: str = "Wk2pQx7Lr4e"      # individual psychosocial care
    first_visit: str = "Ab3dEf5GhJk"  # F
    consultation: str = "Mn7pQr2StUv"  # C, repeatable
    closure: str = "Wx9yZa4BcDe"      # X


DEFAULT_IDS = MentalHealthIds()

# Element codes the program reads and writes, with their meaning.
DIAGNOSIS = "TK_MH5"
EVENT_CATEGORY = "TK_MH6"
SYMPTOM_CATEGORY = "TK_MH1"
INTERVENTION_TYPE = "TK_MH11"
CONSULTATION_TYPE = "TK_MH10"
SEVERITY = "TK_MH13"
PSYCHIATRIC_REFERRAL = "TK_MH61"
IMPROVEMENT = "TK_MH14"
OUTCOME_SCORE = "TK_MH12"
FACE_TO_FACE = "TK_MH53"
PSYCHOTROPICS = "TK_MH17"
NEW_BENEFICIARIES = "TK_MH67"
AGE = "TK_MH36"
LENGTH_OF_INTERVENTION = "TK_MH24"
SEVERITY_CHANGE = "TK_MH38"
SCORE_CHANGE = "TK_MH39"
CONSULTATIONS = "TK_MH58"
FOLLOWUPS = "TK_MH52"
MEAN_DAYS_BETWEEN = "TK_MH23"
FACE_TO_FACE_COUNT = "TK_MH75"
REMOTE_COUNT = "TK_MH74"
SESSION_MODE = "TK_MH54"
UNDER_PSYCHOTROPICS = "TK_MH72"
REFERRED = "TK_MH73"
CONSULTATION_NUMBER = "TK_MH76"
REFERRED_INTERNAL = "TK_MH77"
TOTAL_BENEFICIARIES = "TK_MH68"
CONDITION_AT_EXIT = "TK_MH21"
AGE_DIFFERENCE = "TK_MH60"
# Referral to a service within the organisation.
INTERNAL_REFERRAL_VALUE = "2.1"


def mental_health_program(ids: MentalHealthIds = DEFAULT_IDS) -> Program:
    """The 23 rules of the individual program, in the order they apply."""
    F_, C_, X_ = ids.first_visit, ids.consultation, ids.closure
    fx, fc, lc, ff = first(X_), first(C_), last(C_), first(F_)
    rules = (
        # 1-3: diagnosis and categories from the first visit to the closure
        CopyValue(ff, DIAGNOSIS, fx, DIAGNOSIS),
        CopyValue(ff, EVENT_CATEGORY, fx, EVENT_CATEGORY),
        CopyValue(ff, SYMPTOM_CATEGORY, fx, SYMPTOM_CATEGORY),
        # 4-7: first consultation's assessment back to the first visit
        CopyValue(fc, INTERVENTION_TYPE, ff, INTERVENTION_TYPE),
        CopyValue(fc, CONSULTATION_TYPE, ff, CONSULTATION_TYPE),
        CopyValue(fc, SEVERITY, ff, SEVERITY),
        CopyValue(fc, PSYCHIATRIC_REFERRAL, ff, PSYCHIATRIC_REFERRAL),
        # 8: improvement from the last consultation
        CopyValue(lc, IMPROVEMENT, fx, IMPROVEMENT),
        # 9: length of intervention in days
        DaysBetween(ff, fx, fx, LENGTH_OF_INTERVENTION),
        # 10-11: severity and outcome-score change, first minus last
        SubtractValues(fc, SEVERITY, lc, SEVERITY, fx, SEVERITY_CHANGE),
        SubtractValues(fc, OUTCOME_SCORE, lc, OUTCOME_SCORE, fx, SCORE_CHANGE),
        # 12-14: consultations, follow-ups, mean days between sessions
        SaveEventCount((C_,), fx, CONSULTATIONS),
        FollowupCount(fx, CONSULTATIONS, FOLLOWUPS),
        DivideValues(fx, LENGTH_OF_INTERVENTION, fx, FOLLOWUPS, fx, MEAN_DAYS_BETWEEN),
        # 15-17: face-to-face and remote counts, session mode
        CountMatching(FACE_TO_FACE, (C_,), "true", fx, FACE_TO_FACE_COUNT),
        CountMatching(FACE_TO_FACE, (C_,), "false", fx, REMOTE_COUNT),
        SessionMode(fx, FACE_TO_FACE_COUNT, REMOTE_COUNT, SESSION_MODE),
        # 18-19: psychotropic treatment, any psychiatric referral
        AnyMatchingFlag(PSYCHOTROPICS, (C_,), "true", fx, UNDER_PSYCHOTROPICS),
        AnyMatchingFlag(PSYCHIATRIC_REFERRAL, (C_,), None, fx, REFERRED),
        # 20: number the consultations
        NumberEvents(C_, CONSULTATION_NUMBER),
        # 21: referral within the organisation
        AnyMatchingFlag(PSYCHIATRIC_REFERRAL, (C_,), INTERNAL_REFERRAL_VALUE, fx, REFERRED_INTERNAL),
        # 22: total beneficiaries
        TotalBeneficiaries(NEW_BENEFICIARIES, (C_,), fx, TOTAL_BENEFICIARIES),
        # 23: condition at exit
        ConditionAtExit(OUTCOME_SCORE, (C_,), fx, IMPROVEMENT, SCORE_CHANGE, AGE,
                        CONSULTATIONS, CONDITION_AT_EXIT),
    )
    return Program("mental_health_individual", ids.program, rules)


def age_difference_rule(ids: MentalHealthIds = DEFAULT_IDS) -> SubtractValues:
    """Age at the first consultation minus age at the first closure.

    A single-stage subtraction (first events of two stages), kept from the
    archived rule set as an option.
    """
    return SubtractValues(first(ids.consultation), AGE, first(ids.closure), AGE,
                          first(ids.closure), AGE_DIFFERENCE)
