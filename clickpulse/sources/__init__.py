"""Sources: the click topic (landed files or Kafka), text lines, JDBC tables, generated clicks."""
