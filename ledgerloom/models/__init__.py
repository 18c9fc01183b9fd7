"""Models trained on the journal to give planners and bookkeepers initial estimates."""
