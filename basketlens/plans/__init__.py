"""Jobs that read shop tables from a folder and run one report or maintenance step."""
