from tripmart.llm.cli import main

main()
