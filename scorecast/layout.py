"""Column roles of the student-habit survey table.

The table has an id, 17 numeric habit columns, 12 category columns and the exam score. The
encoded feature order is: habits in the order below, then one indicator per level of each
category column, columns in the order below and levels in code-point order.
"""

ID_COLUMN = "student_id"
LABEL_COLUMN = "exam_score"

# Numeric habit columns, in table (and feature) order.
HABIT_COLUMNS = (
    "age",
    "study_hours_per_day",
    "social_media_hours",
    "netflix_hours",
    "attendance_percentage",
    "sleep_hours",
    "exercise_frequency",
    "mental_health_rating",
    "previous_gpa",
    "semester",
    "stress_level",
    "social_activity",
    "screen_time",
    "parental_support_level",
    "motivation_level",
    "exam_anxiety_score",
    "time_management_score",
)

# Category columns, in one-hot encoding order.
CATEGORY_COLUMNS = (
    "gender",
    "major",
    "diet_quality",
    "parental_education_level",
    "internet_quality",
    "study_environment",
    "learning_style",
    "part_time_job",
    "extracurricular_participation",
    "dropout_risk",
    "access_to_tutoring",
    "family_income_range",
)

# The application's regression settings: regParam (L) and elasticNetParam (A).
DEFAULT_REG_PARAM = 0.1
DEFAULT_ELASTIC_NET_PARAM = 0.1

# Penalty settings the project names: least squares, ridge, the application's mix, lasso, strong lasso.
REGULARIZATION_GRID = ((0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.1, 1.0), (1.0, 1.0))

# Clean spellings of each category column's answers, used to flag unknown spellings.
CLEAN_LEVELS = {
    "gender": ("Female", "Male", "Other"),
    "major": ("Arts", "Biology", "Business", "Computer Science", "Engineering", "Mathematics", "Psychology"),
    "diet_quality": ("Fair", "Good", "Poor"),
    "parental_education_level": ("Bachelor", "High School", "Master", "PhD"),
    "internet_quality": ("Average", "Good", "Poor"),
    "study_environment": ("Cafe", "Co-Learning Group", "Dorm", "Home", "Library"),
    "learning_style": ("Auditory", "Kinesthetic", "Reading", "Visual"),
    "part_time_job": ("No", "Yes"),
    "extracurricular_participation": ("No", "Yes"),
    "dropout_risk": ("No", "Yes"),
    "access_to_tutoring": ("No", "Yes"),
    "family_income_range": ("High", "Low", "Medium"),
}

# Plausible ranges of habit values: percentages and scores in [0, 100], hours per day in [0, 24].
PERCENT_COLUMNS = ("exam_score", "attendance_percentage")
HOURS_COLUMNS = ("study_hours_per_day", "social_media_hours", "netflix_hours", "sleep_hours", "screen_time")
