SELECT * FROM department_holders
