"""School pipelines: the class roster and grades, and the registry of students, courses and enrollments."""
