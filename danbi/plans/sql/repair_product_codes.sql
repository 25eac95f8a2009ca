WITH {{code_repairs}}
SELECT * FROM code_repairs
