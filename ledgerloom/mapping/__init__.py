"""Account mapping: dimension loading, change history and row labelling."""
