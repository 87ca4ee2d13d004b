"""Operations of a training-data pipeline: filtering, deduplicating, searching and mixing documents."""
