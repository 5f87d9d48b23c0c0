"""DataFrame -> DataFrame operators: cleansing, marts, quality checks, reporting views and
approximate summaries. None of them runs an action or creates a session."""
