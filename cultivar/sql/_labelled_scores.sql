SELECT * FROM dsr WHERE prediction IS NOT NULL AND actual IS NOT NULL
