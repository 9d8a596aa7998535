"""Entity resolution for records that spell the same learner or school differently."""
