"""Late-delivery model: features, preparation, training, evaluation and scoring."""
