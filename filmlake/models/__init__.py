"""Jobs that fit and apply statistical models."""

from filmlake.models.effects import rating_factor_model, studio_rating_effects
from filmlake.models.predictions import (
    classify_film_mood,
    impute_rt_ratings,
    predict_film_ratings,
)
from filmlake.models.segments import studio_segments
from filmlake.models.title_matches import learn_title_matches

__all__ = [
    "classify_film_mood",
    "impute_rt_ratings",
    "learn_title_matches",
    "predict_film_ratings",
    "rating_factor_model",
    "studio_rating_effects",
    "studio_segments",
]
