"""Collaborative filtering on a table of ratings.

These modules name the two sides of a rating by role. Similarity is computed between *entities*,
and a *context* is what two entities can have in common. User-based models treat users as entities
and movies as contexts; item-based models swap them. Ratings have the columns ``entity``,
``context`` and a positive ``rating``, with no nulls and one row per (entity, context) pair.
A *target* is an (entity, context) pair whose rating is to be predicted.
"""

TARGET_KEYS = ["entity", "context"]

# Rating scale bounds and the number of neighbours used per prediction.
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
N_NEIGHBORS = 40
