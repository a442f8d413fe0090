WITH /*quality_scores*/
SELECT aspect, field, score FROM full_report
